-- External cell definitions of the third vendor for 2G, 3G and 4G targets.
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
sn AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS node FROM cur
       WHERE vendor = 'ZTE' AND cls = 'SubNetwork_2' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userDefinedNetworkType')[1].value), ''), '####') = 'AN' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') IS NOT NULL),
d AS (
  SELECT CASE cls WHEN 'ExternalGsmCell' THEN 'GSM' WHEN 'ExternalUtranCellFDD' THEN 'UMTS' ELSE 'LTE' END AS technology,
         sn.node AS owner_node, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS name, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'mcc')[1].value), ''), '####') AS mcc, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'mnc')[1].value), ''), '####') AS mnc,
         CASE WHEN cls <> 'ExternalEUtranCellFDD' THEN CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'lac')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'lac')[1].value), ''), '####') AS INTEGER) END END AS lac,
         CASE cls WHEN 'ExternalGsmCell' THEN CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cellIdentity')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cellIdentity')[1].value), ''), '####') AS INTEGER) END WHEN 'ExternalUtranCellFDD' THEN CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cId')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cId')[1].value), ''), '####') AS INTEGER) END END AS ci
  FROM cur LEFT JOIN sn ON sn.load_id = cur.load_id AND sn.sn2 = nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####')
  WHERE vendor = 'ZTE' AND cls IN ('ExternalGsmCell', 'ExternalUtranCellFDD', 'ExternalEUtranCellFDD')
)
SELECT owner_node, d.name, min(mcc) AS mcc, min(mnc) AS mnc, min(lac) AS lac, min(ci) AS ci,
       min(CASE WHEN n.name IS NOT NULL THEN d.name END) AS matched_cell, d.technology
FROM d LEFT JOIN names n ON n.technology = d.technology AND n.name = d.name
GROUP BY d.technology, owner_node, d.name
