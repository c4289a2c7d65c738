-- Every side of every province boundary.
SELECT
    province_id,
    boundary[place][1] AS x1,
    boundary[place][2] AS y1,
    boundary[place + 1][1] AS x2,
    boundary[place + 1][2] AS y2
FROM (SELECT *, unnest(range(1, len(boundary))) AS place FROM provinces)
