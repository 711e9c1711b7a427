SELECT e.movement_id, t.name AS equipment_type, count(*) AS quantity
FROM movement_equipment e
LEFT JOIN code_lists t ON t.kind = 'equipment_type' AND t.code_id = e.equipment_type_id
GROUP BY ALL
