"""Expected-result SQL of the housing jobs, in DuckDB's dialect."""

_COLUMNS = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
            "population", "households", "median_income", "median_house_value"]


def _profile(c: str) -> str:
    return (f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
            f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
            f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM housing_blocks")


COLUMN_PROFILES_SQL = "\nUNION ALL\n".join(_profile(c) for c in _COLUMNS)

FIRST_BLOCKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY block_id) AS INTEGER) AS position, block_id, latitude,
       median_income, median_house_value
FROM housing_blocks ORDER BY block_id LIMIT 5
"""

BLOCK_RATIOS_SQL = """
SELECT block_id,
       CASE WHEN households = 0 THEN NULL ELSE total_rooms / households END AS rooms_per_household,
       CASE WHEN total_rooms = 0 THEN NULL ELSE population / total_rooms END AS persons_per_room
FROM housing_blocks
"""

BLOCK_FEATURES_SQL = """
SELECT block_id, housing_median_age, latitude, median_income,
       CASE WHEN households = 0 THEN NULL ELSE total_rooms / households END AS rooms_per_household,
       CASE WHEN total_rooms = 0 THEN NULL ELSE population / total_rooms END AS persons_per_room,
       median_house_value / 100000.0 AS label
FROM housing_blocks
"""

_BUCKET = " + ".join(f"CAST(latitude >= {b}.0 AS INTEGER)" for b in range(32, 42))

LATITUDE_BUCKETS_SQL = f"""
SELECT block_id, latitude,
       CAST(CASE WHEN latitude IS NULL OR isnan(latitude) THEN NULL ELSE {_BUCKET} END AS INTEGER) AS bucket
FROM housing_blocks
"""
