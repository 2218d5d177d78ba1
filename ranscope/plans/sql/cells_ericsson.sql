-- Cells of the first vendor with site and controller.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
nodeb AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'nodeBFunctionIubLink')[1].value), ''), '####') AS iub, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####') AS site FROM cur WHERE vendor = 'ERICSSON' AND cls = 'NodeBFunction')
SELECT DISTINCT * FROM (
  SELECT 'ERICSSON' AS vendor, 'GSM' AS technology, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELL_NAME')[1].value), ''), '####') AS cell,
         left(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELL_NAME')[1].value), ''), '####'), length(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELL_NAME')[1].value), ''), '####')) - 1) AS site, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BSC_NAME')[1].value), ''), '####') AS node
  FROM cur WHERE vendor = 'ERICSSON' AND cls = 'INTERNAL_CELL'
  UNION ALL
  SELECT 'ERICSSON', 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'UtranCell_id')[1].value), ''), '####'), nodeb.site, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####')
  FROM cur LEFT JOIN nodeb ON nodeb.load_id = cur.load_id AND nodeb.iub = nullif(nullif(trim(list_filter(params, lambda p: p.name = 'utranCellIubLink')[1].value), ''), '####')
  WHERE vendor = 'ERICSSON' AND cls = 'UtranCell'
  UNION ALL
  SELECT 'ERICSSON', 'LTE', coalesce(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####'), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'EUtranCellFDD_id')[1].value), ''), '####')), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####'), NULL
  FROM cur WHERE vendor = 'ERICSSON' AND cls = 'EUtranCellFDD'
) WHERE cell IS NOT NULL
