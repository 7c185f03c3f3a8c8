-- Reference result of the projected outlines query.
WITH proj AS (
    SELECT (sin(radians(39)) + sin(radians(45))) / 2 AS n,
           cos(radians(39)) ^ 2 + (sin(radians(39)) + sin(radians(45))) * sin(radians(39)) AS cc
)
SELECT o.region, o.subregion, o."group", o."order", (sqrt(p.cc - 2 * p.n * sin(radians(o.lat))) / p.n) * sin((p.n * radians(o.long + 96))) AS x, (sqrt(p.cc - 2 * p.n * sin(radians(23))) / p.n) - (sqrt(p.cc - 2 * p.n * sin(radians(o.lat))) / p.n) * cos((p.n * radians(o.long + 96))) AS y
FROM state_outlines o CROSS JOIN proj p
