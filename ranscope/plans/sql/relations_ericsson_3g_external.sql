-- 3G relations of the first vendor to external 2G and 3G cells.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
r AS (SELECT nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####') AS source_node, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'UtranCell_id')[1].value), ''), '####') AS source_cell, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'adjacentCell')[1].value), ''), '####') AS adjacent
      FROM cur WHERE vendor = 'ERICSSON' AND cls IN ('GsmRelation', 'UtranRelation'))
SELECT DISTINCT * FROM (
  SELECT 'ERICSSON' AS source_vendor, 'UMTS' AS source_technology, source_node, source_cell, 'GSM' AS target_technology,
         substr(adjacent, strpos(adjacent, 'ExternalGsmCell=') + 16) AS target_cell FROM r WHERE strpos(adjacent, 'ExternalGsmCell=') > 0
  UNION ALL
  SELECT 'ERICSSON', 'UMTS', source_node, source_cell, 'UMTS',
         substr(adjacent, strpos(adjacent, 'ExternalUtranCell=') + 18) FROM r WHERE strpos(adjacent, 'ExternalUtranCell=') > 0
) WHERE source_cell IS NOT NULL AND target_cell IS NOT NULL
