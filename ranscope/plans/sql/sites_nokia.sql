-- Sites of the fourth vendor placed under controllers by distinguished-name prefix.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
ctrl AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####') AS dn, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') AS node FROM cur WHERE vendor = 'NOKIA' AND cls IN ('BSC', 'RNC')),
s AS (SELECT load_id, CASE cls WHEN 'BCF' THEN 'GSM' ELSE 'UMTS' END AS technology, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') AS site,
             CASE WHEN strpos(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####'), '/') > 0 THEN regexp_extract(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####'), '^(.*)/[^/]*$', 1) END AS parent
      FROM cur WHERE vendor = 'NOKIA' AND cls IN ('BCF', 'WBTS'))
SELECT DISTINCT * FROM (
  SELECT 'NOKIA' AS vendor, s.technology, s.site, ctrl.node FROM s LEFT JOIN ctrl ON ctrl.load_id = s.load_id AND ctrl.dn = s.parent AND ctrl.node IS NOT NULL
  UNION ALL
  SELECT 'NOKIA', 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####'), NULL FROM cur WHERE vendor = 'NOKIA' AND cls = 'LNBTS'
) WHERE site IS NOT NULL
