-- Cells of the third vendor with site and controller.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
sn AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS node FROM cur
       WHERE vendor = 'ZTE' AND cls = 'SubNetwork_2' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userDefinedNetworkType')[1].value), ''), '####') = 'AN' AND nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') IS NOT NULL),
bsm AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'meContext_id')[1].value), ''), '####') AS me, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BtsSiteManager_id')[1].value), ''), '####') AS bsm_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS site
        FROM cur WHERE vendor = 'ZTE' AND cls = 'BtsSiteManager'),
nodeb AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'refIubLink')[1].value), ''), '####') AS iub, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS site
          FROM cur WHERE vendor = 'ZTE' AND cls = 'NodeBFunction'),
enb AS (SELECT DISTINCT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'meContext_id')[1].value), ''), '####') AS me, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS site FROM cur WHERE vendor = 'ZTE' AND cls = 'ENBFunction'),
c AS (SELECT load_id, cls, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS cell, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'meContext_id')[1].value), ''), '####') AS me,
             nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BtsSiteManager_id')[1].value), ''), '####') AS bsm_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'refIubLink')[1].value), ''), '####') AS iub FROM cur
      WHERE vendor = 'ZTE' AND cls IN ('GsmCell', 'UtranCellFDD', 'EUtranCellFDD'))
SELECT DISTINCT * FROM (
  SELECT 'ZTE' AS vendor, 'GSM' AS technology, c.cell, bsm.site, sn.node FROM c
  LEFT JOIN bsm ON bsm.load_id = c.load_id AND bsm.sn2 = c.sn2 AND bsm.me = c.me AND bsm.bsm_id = c.bsm_id
  LEFT JOIN sn ON sn.load_id = c.load_id AND sn.sn2 = c.sn2
  WHERE c.cls = 'GsmCell'
  UNION ALL
  SELECT 'ZTE', 'UMTS', c.cell, nodeb.site, sn.node FROM c
  LEFT JOIN nodeb ON nodeb.load_id = c.load_id AND nodeb.sn2 = c.sn2 AND nodeb.iub = c.iub
  LEFT JOIN sn ON sn.load_id = c.load_id AND sn.sn2 = c.sn2
  WHERE c.cls = 'UtranCellFDD'
  UNION ALL
  SELECT 'ZTE', 'LTE', c.cell, enb.site, NULL FROM c LEFT JOIN enb ON enb.load_id = c.load_id AND enb.me = c.me
  WHERE c.cls = 'EUtranCellFDD'
) WHERE cell IS NOT NULL
