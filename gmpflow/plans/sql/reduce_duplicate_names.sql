-- One master row per conformed name: the Listed row with the greatest seq, else the greatest seq.
WITH c AS (
  SELECT *,
         regexp_replace(
           regexp_replace(regexp_replace(name, '(?s)(NSE|BSE)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*SME.*', ''),
                          '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'),
           'IPO(U|O|C|CT|LT|CAllotted|L@.*)$', '') AS cname
  FROM ipo_master
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cname ORDER BY (status = 'Listed') DESC, seq DESC) AS rn,
         min(seq) OVER (PARTITION BY cname) AS first_seq, count(*) OVER (PARTITION BY cname) AS copies
  FROM c
)
SELECT cname AS name, seq, first_seq, copies, status, issue_price, gmp, listing_price, sub_qib FROM r WHERE rn = 1
