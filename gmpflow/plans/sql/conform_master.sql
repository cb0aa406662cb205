-- Stored master brought to shape: names without exchange suffix or fused badge, dates parsed, stage filled.
SELECT seq,
       regexp_replace(
         regexp_replace(regexp_replace(name, '(?s)(NSE|BSE)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*SME.*', ''),
                        '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'),
         'IPO(U|O|C|CT|LT|CAllotted|L@.*)$', '') AS name,
       CASE WHEN regexp_full_match(listing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(listing_date, '%Y-%m-%d') AS DATE) END AS listing_date,
       status, coalesce(data_stage, 'Early') AS data_stage
FROM ipo_master
