-- Controllers of the first vendor in the current load.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
)
SELECT DISTINCT * FROM (
  SELECT 'ERICSSON' AS vendor, 'GSM' AS technology, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BSC_NAME')[1].value), ''), '####') AS node, 'BSC' AS node_type FROM cur WHERE vendor = 'ERICSSON' AND cls = 'BSC'
  UNION ALL
  SELECT 'ERICSSON', 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####'), 'RNC' FROM cur WHERE vendor = 'ERICSSON' AND cls = 'RncFunction'
) WHERE node IS NOT NULL
