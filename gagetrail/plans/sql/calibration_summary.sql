SELECT g.serial_number, g.gage_type, g.manufacturer, g.model_number, g.graduation, g."procedure",
       g.procedure_number, c.sn_gage_used_to_cal, c.date_calibrated, c.calibrated_by, c.status, c.notes,
       c.checkpoint_a_value, p.a1, p.a2, p.a3, c.checkpoint_b_value, p.b1, p.b2, p.b3,
       c.checkpoint_c_value, p.c1, p.c2, p.c3
  FROM gage_registry g
  JOIN calibration_events c ON c.gage_id = g.id
  LEFT JOIN {PIVOT} p ON p.calibration_id = c.id
 ORDER BY c.date_calibrated DESC
