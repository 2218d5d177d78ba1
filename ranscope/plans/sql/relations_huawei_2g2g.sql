-- 2G-to-2G relations of the second vendor to own cells or to 2G external definitions.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
sys AS (SELECT DISTINCT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SYSOBJECTID')[1].value), ''), '####') AS node FROM cur WHERE vendor = 'HUAWEI' AND cls = 'SYS' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SYSOBJECTID')[1].value), ''), '####') IS NOT NULL),
g AS (SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLID')[1].value), ''), '####') AS cid, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') AS cell FROM cur WHERE vendor = 'HUAWEI' AND cls = 'GCELL' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLID')[1].value), ''), '####') IS NOT NULL),
x AS (SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'EXT2GCELLID')[1].value), ''), '####') AS cid, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'EXT2GCELLNAME')[1].value), ''), '####') AS cell FROM cur WHERE vendor = 'HUAWEI' AND cls = 'GEXT2GCELL' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'EXT2GCELLID')[1].value), ''), '####') IS NOT NULL),
r AS (SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SRC2GNCELLID')[1].value), ''), '####') AS src, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'NBR2GNCELLID')[1].value), ''), '####') AS nbr FROM cur WHERE vendor = 'HUAWEI' AND cls = 'G2GNCELL'),
t AS (
  SELECT r.load_id, r.filename, r.src, r.nbr, coalesce(g.cell, x.cell) AS target_cell
  FROM r LEFT JOIN g ON g.load_id = r.load_id AND g.filename = r.filename AND g.cid = r.nbr
         LEFT JOIN x ON x.load_id = r.load_id AND x.filename = r.filename AND x.cid = r.nbr
)
SELECT DISTINCT 'HUAWEI' AS source_vendor, 'GSM' AS source_technology, sys.node AS source_node, s.cell AS source_cell,
       'GSM' AS target_technology, t.target_cell
FROM t JOIN g s ON s.load_id = t.load_id AND s.filename = t.filename AND s.cid = t.src
LEFT JOIN sys ON sys.load_id = t.load_id AND sys.filename = t.filename
WHERE s.cell IS NOT NULL AND t.target_cell IS NOT NULL
