WITH r AS (SELECT * FROM gage_registry WHERE serial_number IS NOT NULL),
     c AS (SELECT * FROM current_gages WHERE serial_number IS NOT NULL),
     j AS (SELECT COALESCE(r.serial_number, c.serial_number) AS serial_number,
                  CASE WHEN c.serial_number IS NULL THEN 'registry_only'
                       WHEN r.serial_number IS NULL THEN 'current_only' ELSE 'differs' END AS side,
                  CASE WHEN r.serial_number IS NOT NULL AND c.serial_number IS NOT NULL THEN list_filter([
                    CASE WHEN r.gage_type IS DISTINCT FROM c.gage_type THEN 'gage_type' END,
                    CASE WHEN r.graduation IS DISTINCT FROM c.graduation THEN 'graduation' END,
                    CASE WHEN r.manufacturer IS DISTINCT FROM c.manufacturer THEN 'manufacturer' END,
                    CASE WHEN r.model_number IS DISTINCT FROM c.model_number THEN 'model_number' END,
                    CASE WHEN r."procedure" IS DISTINCT FROM c.procedure_name THEN 'procedure' END,
                    CASE WHEN r.procedure_number IS DISTINCT FROM c.procedure_number THEN 'procedure_number' END
                  ], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS differing
             FROM r FULL OUTER JOIN c ON r.serial_number = c.serial_number)
SELECT * FROM j WHERE side <> 'differs' OR len(differing) > 0
