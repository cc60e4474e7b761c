-- Team values the exact regular-team filter removes, per role.
WITH r AS (
  SELECT 'bat' AS role, bat_team AS team, mid FROM deliveries
  UNION ALL
  SELECT 'bowl' AS role, bowl_team AS team, mid FROM deliveries
), g AS (
  SELECT role, team, count(*) AS rows, count(DISTINCT mid) AS matches
  FROM r WHERE team IS NULL OR team NOT IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls')
  GROUP BY role, team
), reg(name) AS (
  VALUES ('Amber Comets'), ('Bay Thunder'), ('Capital Strikers'), ('Delta Rangers'),
         ('Eastern Lynx'), ('Forest Owls'), ('Granite Kings'), ('Harbour Gulls')
)
SELECT g.role, g.team, g.rows, g.matches, reg.name AS near_regular
FROM g LEFT JOIN reg ON lower(reg.name) = lower(trim(g.team))
