-- Cells of the second vendor, bound to sites inside their own file.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
sys AS (SELECT DISTINCT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SYSOBJECTID')[1].value), ''), '####') AS node FROM cur WHERE vendor = 'HUAWEI' AND cls = 'SYS' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SYSOBJECTID')[1].value), ''), '####') IS NOT NULL),
bind AS (SELECT DISTINCT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLID')[1].value), ''), '####') AS cell_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BTSID')[1].value), ''), '####') AS bts_id FROM cur WHERE vendor = 'HUAWEI' AND cls = 'CELLBIND2BTS'),
bts AS (SELECT DISTINCT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BTSID')[1].value), ''), '####') AS bts_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BTSNAME')[1].value), ''), '####') AS site FROM cur WHERE vendor = 'HUAWEI' AND cls = 'BTS'),
enb AS (SELECT DISTINCT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'ENODEBFUNCTIONNAME')[1].value), ''), '####') AS site FROM cur WHERE vendor = 'HUAWEI' AND cls = 'ENODEBFUNCTION' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'ENODEBFUNCTIONNAME')[1].value), ''), '####') IS NOT NULL),
g AS (SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLID')[1].value), ''), '####') AS cell_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') AS cell FROM cur WHERE vendor = 'HUAWEI' AND cls = 'GCELL')
SELECT DISTINCT * FROM (
  SELECT 'HUAWEI' AS vendor, 'GSM' AS technology, g.cell, bts.site, sys.node
  FROM g LEFT JOIN bind ON bind.load_id = g.load_id AND bind.filename = g.filename AND bind.cell_id = g.cell_id
         LEFT JOIN bts ON bts.load_id = g.load_id AND bts.filename = g.filename AND bts.bts_id = bind.bts_id
         LEFT JOIN sys ON sys.load_id = g.load_id AND sys.filename = g.filename
  UNION ALL
  SELECT 'HUAWEI', 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####'), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'NODEBNAME')[1].value), ''), '####'), sys.node
  FROM cur LEFT JOIN sys ON sys.load_id = cur.load_id AND sys.filename = cur.filename
  WHERE vendor = 'HUAWEI' AND cls = 'UCELL'
  UNION ALL
  SELECT 'HUAWEI', 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####'), enb.site, NULL
  FROM cur LEFT JOIN enb ON enb.load_id = cur.load_id AND enb.filename = cur.filename
  WHERE vendor = 'HUAWEI' AND cls = 'CELL'
) WHERE cell IS NOT NULL
