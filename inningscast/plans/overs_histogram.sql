-- Archive rows per whole over.
WITH b AS (
  SELECT CAST(least(floor(overs), 19) AS INTEGER) AS over_no, mid
  FROM deliveries WHERE overs IS NOT NULL AND NOT isnan(overs) AND overs >= 0
), axis AS (SELECT CAST(range AS INTEGER) AS over_no FROM range(0, 20))
SELECT axis.over_no, count(b.over_no) AS rows, count(DISTINCT b.mid) AS matches
FROM axis LEFT JOIN b ON axis.over_no = b.over_no
GROUP BY axis.over_no
