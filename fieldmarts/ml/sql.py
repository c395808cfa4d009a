"""The exact results among the model jobs in DuckDB SQL; the tests compare the two."""

from fieldmarts.functions.sql import finite

ONE_HOT_FEATURES = f"""
WITH categories AS (
    SELECT weather, CAST(row_number() OVER (ORDER BY weather NULLS LAST) - 1 AS INTEGER) AS weather_slot
    FROM (SELECT DISTINCT weather FROM deliveries)
), trips AS (
    SELECT *, (SELECT count(*) FROM categories) AS width
    FROM (SELECT 'deliveries' AS source_table, * FROM deliveries
          UNION ALL BY NAME SELECT 'delivery_inbox' AS source_table, * FROM delivery_inbox)
)
SELECT source_table, delivery_id, t.weather, weather_slot,
       [CASE WHEN place = weather_slot THEN 1e0 ELSE 0e0 END FOR place IN range(width)]
           || [{finite("distance_km")}, {finite("volume_m3")}] AS features
FROM trips t LEFT JOIN categories c ON c.weather IS NOT DISTINCT FROM t.weather
"""
