"""Algorithms implemented as DataFrame-to-DataFrame transformations.

Most operators scan their input more than once. Pass them stored tables, or call ``kinrank.session.materialise`` on
expensive inputs first to avoid recomputation.
"""
