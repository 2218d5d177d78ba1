-- Sites of the third vendor linked to their subnetwork controller.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
sn AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS node FROM cur
       WHERE vendor = 'ZTE' AND cls = 'SubNetwork_2' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userDefinedNetworkType')[1].value), ''), '####') = 'AN')
SELECT DISTINCT * FROM (
  SELECT 'ZTE' AS vendor, CASE cls WHEN 'BtsSiteManager' THEN 'GSM' ELSE 'UMTS' END AS technology, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS site, sn.node
  FROM cur LEFT JOIN sn ON sn.load_id = cur.load_id AND sn.sn2 = nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####')
  WHERE vendor = 'ZTE' AND cls IN ('BtsSiteManager', 'NodeBFunction')
  UNION ALL
  SELECT 'ZTE', 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####'), NULL FROM cur WHERE vendor = 'ZTE' AND cls = 'ENBFunction'
) WHERE site IS NOT NULL
