-- Controllers of the second vendor: the SYS object of each file, typed by the file's basic class.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
sys AS (SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SYSOBJECTID')[1].value), ''), '####') AS node FROM cur WHERE vendor = 'HUAWEI' AND cls = 'SYS')
SELECT DISTINCT * FROM (
  SELECT 'HUAWEI' AS vendor, 'GSM' AS technology, node, 'BSC' AS node_type FROM sys
  WHERE EXISTS (SELECT 1 FROM cur WHERE vendor = 'HUAWEI' AND cls = 'BSCBASIC' AND cur.load_id = sys.load_id AND cur.filename = sys.filename)
  UNION ALL
  SELECT 'HUAWEI', 'UMTS', node, 'RNC' FROM sys
  WHERE EXISTS (SELECT 1 FROM cur WHERE vendor = 'HUAWEI' AND cls = 'URNCBASIC' AND cur.load_id = sys.load_id AND cur.filename = sys.filename)
) WHERE node IS NOT NULL
