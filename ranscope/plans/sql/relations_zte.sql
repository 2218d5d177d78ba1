-- Neighbour relations of the third vendor; the target is the last element of adjacentCell.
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
r AS (SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS label, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'adjacentCell')[1].value), ''), '####') AS adjacent,
             CASE cls WHEN 'GsmRelation' THEN 'GsmCell' WHEN 'UtranRelation' THEN 'UtranCellFDD' ELSE 'EUtranCellFDD' END AS src_cls
      FROM cur WHERE vendor = 'ZTE' AND cls IN ('GsmRelation', 'UtranRelation', 'EUtranRelation')),
c AS (SELECT load_id, filename, cls, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS sn2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') AS cell
      FROM cur WHERE vendor = 'ZTE' AND cls IN ('GsmCell', 'UtranCellFDD', 'EUtranCellFDD')),
j AS (
  SELECT c.cls, c.cell, CASE WHEN c.cls <> 'EUtranCellFDD' THEN sn.node END AS node,
         regexp_extract(r.adjacent, '([^=,]*)$', 1) AS target_cell,
         regexp_extract(r.adjacent, '(?:^|,)([^=,]*)=[^=,]*$', 1) AS tcls
  FROM r JOIN c ON c.load_id = r.load_id AND c.filename = r.filename AND c.cell = r.label AND c.cls = r.src_cls
  LEFT JOIN sn ON sn.load_id = c.load_id AND sn.sn2 = c.sn2
  WHERE strpos(r.adjacent, '=') > 0
)
SELECT DISTINCT 'ZTE' AS source_vendor,
       CASE cls WHEN 'GsmCell' THEN 'GSM' WHEN 'UtranCellFDD' THEN 'UMTS' ELSE 'LTE' END AS source_technology,
       node AS source_node, cell AS source_cell,
       CASE WHEN tcls LIKE '%EUtran%' THEN 'LTE' WHEN tcls LIKE '%Utran%' THEN 'UMTS'
            WHEN tcls IN ('ExternalGsmCell', 'GsmCell') THEN 'GSM' END AS target_technology,
       target_cell
FROM j WHERE cell IS NOT NULL AND target_cell IS NOT NULL
