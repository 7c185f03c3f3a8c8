-- Reference result of the outline coverage query.
WITH d AS (SELECT lower(name) AS region, abbr FROM state_dim),
o AS (SELECT region, count(DISTINCT "group") AS rings, count(*) AS vertices FROM state_outlines GROUP BY region)
SELECT coalesce(d.region, o.region) AS region, d.abbr, d.region IS NOT NULL AS in_dim, o.region IS NOT NULL AS in_outlines,
       coalesce(o.rings, 0) AS rings, coalesce(o.vertices, 0) AS vertices
FROM d FULL JOIN o ON d.region = o.region
