-- Sites of the second vendor under their file's controller.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
sys AS (SELECT DISTINCT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SYSOBJECTID')[1].value), ''), '####') AS node FROM cur WHERE vendor = 'HUAWEI' AND cls = 'SYS')
SELECT DISTINCT * FROM (
  SELECT 'HUAWEI' AS vendor, CASE cls WHEN 'BTS' THEN 'GSM' ELSE 'UMTS' END AS technology,
         CASE cls WHEN 'BTS' THEN nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BTSNAME')[1].value), ''), '####') ELSE nullif(nullif(trim(list_filter(params, lambda p: p.name = 'NODEBNAME')[1].value), ''), '####') END AS site, sys.node
  FROM cur LEFT JOIN sys ON sys.load_id = cur.load_id AND sys.filename = cur.filename
  WHERE vendor = 'HUAWEI' AND cls IN ('BTS', 'UNODEB')
  UNION ALL
  SELECT 'HUAWEI', 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'ENODEBFUNCTIONNAME')[1].value), ''), '####'), NULL FROM cur WHERE vendor = 'HUAWEI' AND cls = 'ENODEBFUNCTION'
) WHERE site IS NOT NULL
