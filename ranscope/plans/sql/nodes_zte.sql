-- Controllers of the third vendor: access-network subnetworks with sites of their technology.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
sn AS (SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS node FROM cur
       WHERE vendor = 'ZTE' AND cls = 'SubNetwork_2' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userDefinedNetworkType')[1].value), ''), '####') = 'AN'),
mem AS (SELECT load_id, filename, cls, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2 FROM cur WHERE vendor = 'ZTE' AND cls IN ('BtsSiteManager', 'NodeBFunction'))
SELECT DISTINCT * FROM (
  SELECT 'ZTE' AS vendor, 'GSM' AS technology, node, 'BSC' AS node_type FROM sn
  WHERE EXISTS (SELECT 1 FROM mem WHERE mem.cls = 'BtsSiteManager' AND mem.load_id = sn.load_id AND mem.filename = sn.filename AND mem.sn2 = sn.sn2)
  UNION ALL
  SELECT 'ZTE', 'UMTS', node, 'RNC' FROM sn
  WHERE EXISTS (SELECT 1 FROM mem WHERE mem.cls = 'NodeBFunction' AND mem.load_id = sn.load_id AND mem.filename = sn.filename AND mem.sn2 = sn.sn2)
) WHERE node IS NOT NULL
