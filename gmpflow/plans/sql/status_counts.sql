-- Master row counts: total, Listed, Upcoming and Corrupted.
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'Listed') AS listed,
       count(*) FILTER (WHERE status = 'Upcoming') AS upcoming,
       count(*) FILTER (WHERE data_stage = 'Corrupted') AS corrupted
FROM ipo_master
