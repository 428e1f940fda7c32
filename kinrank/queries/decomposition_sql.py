"""DuckDB reference SQL for the queries in ``decomposition`` that have a closed-form solution."""

from __future__ import annotations

FEATURE_VECTORS = """
    SELECT row_id, species, [sepal_length, sepal_width, petal_length, petal_width] AS features FROM specimens
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)"""

# In two dimensions, the leading right singular vector is determined by a single angle.
_MAIN_AXIS_PROJECTION = """(
    SELECT row_id, x, y, cos(angle) AS v_x, sin(angle) AS v_y, x * cos(angle) + y * sin(angle) AS along
    FROM (SELECT *, atan2(2 * sum(x * y) OVER (), sum(x * x - y * y) OVER ()) / 2 AS angle
          FROM point_cloud WHERE isfinite(x) AND isfinite(y)))"""

RANK_ONE_FACTORS = f"""
    SELECT row_id, along / singular_value AS u, singular_value, v_x, v_y
    FROM (SELECT *, sqrt(sum(along * along) OVER ()) AS singular_value FROM {_MAIN_AXIS_PROJECTION})
    WHERE singular_value > 0"""

RANK_ONE_POINTS = f"SELECT row_id, x, y, along * v_x AS x_hat, along * v_y AS y_hat FROM {_MAIN_AXIS_PROJECTION}"
