"""DuckDB reference SQL for the queries in ``streams`` that have no batch equivalent."""

from __future__ import annotations

from kinrank.queries.bloom_sql import words
from kinrank.queries.files_sql import LOADED_RATINGS
from kinrank.queries.shared_sql import LATEST_RATINGS, PANEL, slope_one_model_sql

SPLIT_LINES = f"""
    SELECT * EXCLUDE (fold), if(fold < 8, 'train', 'test') AS split FROM ({LOADED_RATINGS}) WHERE ts IS NOT NULL"""

CURRENT_RATINGS = f"SELECT * FROM {LATEST_RATINGS}"

PANEL_MODEL = f"SELECT * FROM {slope_one_model_sql(PANEL, 'DOUBLE')}"

PROBED_TITLE_FILTER = words("title_probes", 32)
