-- Keyword flag from the name (Solar, Energy, Tech, Defence, Green; any case) against the stored flag.
SELECT seq, name, bonus, sector_bonus AS stored, bonus IS NOT DISTINCT FROM sector_bonus AS agrees
FROM (
  SELECT seq, name, sector_bonus,
         CASE WHEN lower(name) LIKE '%solar%' OR lower(name) LIKE '%energy%' OR lower(name) LIKE '%tech%'
                OR lower(name) LIKE '%defence%' OR lower(name) LIKE '%green%' THEN 1 ELSE 0 END AS bonus
  FROM ipo_master
)
