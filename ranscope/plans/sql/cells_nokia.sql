-- Cells of the fourth vendor named name(id), placed by distinguished-name prefix.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
ctrl AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####') AS dn, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') AS node FROM cur WHERE vendor = 'NOKIA' AND cls IN ('BSC', 'RNC') AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') IS NOT NULL),
s AS (SELECT DISTINCT s0.load_id, s0.cls, s0.dn, s0.site, ctrl.node FROM (
        SELECT load_id, cls, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####') AS dn, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') AS site,
               regexp_extract(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####'), '^(.*)/[^/]*$', 1) AS parent
        FROM cur WHERE vendor = 'NOKIA' AND cls IN ('BCF', 'WBTS', 'LNBTS')) s0
      LEFT JOIN ctrl ON ctrl.load_id = s0.load_id AND ctrl.dn = s0.parent AND s0.cls <> 'LNBTS'),
c AS (SELECT load_id, cls,
             CASE cls WHEN 'BTS' THEN 'GSM' WHEN 'WCEL' THEN 'UMTS' ELSE 'LTE' END AS technology,
             nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') || '(' || CASE cls WHEN 'BTS' THEN nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cellId')[1].value), ''), '####') WHEN 'WCEL' THEN nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CId')[1].value), ''), '####') ELSE nullif(nullif(trim(list_filter(params, lambda p: p.name = 'eutraCelId')[1].value), ''), '####') END || ')' AS cell,
             CASE WHEN strpos(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####'), '/') > 0 THEN regexp_extract(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'DISTNAME')[1].value), ''), '####'), '^(.*)/[^/]*$', 1) END AS parent
      FROM cur WHERE vendor = 'NOKIA' AND cls IN ('BTS', 'WCEL', 'LNCEL'))
SELECT DISTINCT 'NOKIA' AS vendor, c.technology, c.cell, s.site, s.node FROM c
LEFT JOIN s ON s.load_id = c.load_id AND s.dn = c.parent AND s.site IS NOT NULL
  AND s.cls = CASE c.cls WHEN 'BTS' THEN 'BCF' WHEN 'WCEL' THEN 'WBTS' ELSE 'LNBTS' END
WHERE c.cell IS NOT NULL
