(SELECT calibration_id,
        max(CASE WHEN checkpoint = 'A' AND reading_number = 1 THEN value END) AS a1,
        max(CASE WHEN checkpoint = 'A' AND reading_number = 2 THEN value END) AS a2,
        max(CASE WHEN checkpoint = 'A' AND reading_number = 3 THEN value END) AS a3,
        max(CASE WHEN checkpoint = 'B' AND reading_number = 1 THEN value END) AS b1,
        max(CASE WHEN checkpoint = 'B' AND reading_number = 2 THEN value END) AS b2,
        max(CASE WHEN checkpoint = 'B' AND reading_number = 3 THEN value END) AS b3,
        max(CASE WHEN checkpoint = 'C' AND reading_number = 1 THEN value END) AS c1,
        max(CASE WHEN checkpoint = 'C' AND reading_number = 2 THEN value END) AS c2,
        max(CASE WHEN checkpoint = 'C' AND reading_number = 3 THEN value END) AS c3
   FROM calibration_readings WHERE calibration_id IS NOT NULL GROUP BY calibration_id)
