-- 2G neighbour relations of the first vendor to 2G and 3G targets, unknown targets kept.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
names AS (SELECT DISTINCT technology, name FROM (
  SELECT 'GSM' AS technology, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELL_NAME')[1].value), ''), '####') AS name FROM cur WHERE vendor = 'ERICSSON' AND cls = 'INTERNAL_CELL'
  UNION ALL SELECT 'GSM', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') FROM cur WHERE vendor = 'HUAWEI' AND cls = 'GCELL'
  UNION ALL SELECT 'GSM', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') FROM cur WHERE vendor = 'ZTE' AND cls = 'GsmCell'
  UNION ALL SELECT 'GSM', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') || '(' || nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cellId')[1].value), ''), '####') || ')' FROM cur WHERE vendor = 'NOKIA' AND cls = 'BTS'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'UtranCell_id')[1].value), ''), '####') FROM cur WHERE vendor = 'ERICSSON' AND cls = 'UtranCell'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') FROM cur WHERE vendor = 'HUAWEI' AND cls = 'UCELL'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') FROM cur WHERE vendor = 'ZTE' AND cls = 'UtranCellFDD'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') || '(' || nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CId')[1].value), ''), '####') || ')' FROM cur WHERE vendor = 'NOKIA' AND cls = 'WCEL'
  UNION ALL SELECT 'LTE', coalesce(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####'), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'EUtranCellFDD_id')[1].value), ''), '####')) FROM cur WHERE vendor = 'ERICSSON' AND cls = 'EUtranCellFDD'
  UNION ALL SELECT 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') FROM cur WHERE vendor = 'HUAWEI' AND cls = 'CELL'
  UNION ALL SELECT 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') FROM cur WHERE vendor = 'ZTE' AND cls = 'EUtranCellFDD'
  UNION ALL SELECT 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') || '(' || nullif(nullif(trim(list_filter(params, lambda p: p.name = 'eutraCelId')[1].value), ''), '####') || ')' FROM cur WHERE vendor = 'NOKIA' AND cls = 'LNCEL'
) WHERE name IS NOT NULL),
r AS (SELECT DISTINCT 'ERICSSON' AS source_vendor, 'GSM' AS source_technology, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BSC_NAME')[1].value), ''), '####') AS source_node,
             nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELL_NAME')[1].value), ''), '####') AS source_cell, CASE cls WHEN 'NREL' THEN 'GSM' ELSE 'UMTS' END AS target_technology,
             nullif(nullif(trim(list_filter(params, lambda p: p.name = 'NREL_NAME')[1].value), ''), '####') AS target_cell
      FROM cur WHERE vendor = 'ERICSSON' AND cls IN ('NREL', 'UTRAN_NREL'))
SELECT r.*, EXISTS (SELECT 1 FROM names n WHERE n.technology = r.target_technology AND n.name = r.target_cell) AS target_known
FROM r WHERE source_cell IS NOT NULL AND target_cell IS NOT NULL
