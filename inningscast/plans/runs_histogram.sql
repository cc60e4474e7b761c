-- Running runs of cleaned rows in twenty buckets of fifteen.
WITH b AS (
  SELECT CAST(least(floor(runs / 15.0) + 1, 20) AS INTEGER) AS bucket
  FROM deliveries WHERE bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND overs >= 5.0 AND NOT isnan(overs) AND runs IS NOT NULL AND runs >= 0
), axis AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(1, 21))
SELECT axis.bucket, (axis.bucket - 1) * 15 AS low_edge, axis.bucket * 15 AS high_edge,
       count(b.bucket) AS rows
FROM axis LEFT JOIN b ON axis.bucket = b.bucket
GROUP BY axis.bucket
