-- Every record with all known fields. A field is null unless it has the right JSON type.
WITH fields AS (
    SELECT *,
        if(json_type(doc, '$.bus_id') = 'VARCHAR', doc ->> 'bus_id', NULL) AS bus_id,
        if(json_type(doc, '$.route_id') = 'VARCHAR', doc ->> 'route_id', NULL) AS route_id,
        if(json_type(doc, '$.sensor_id') = 'VARCHAR', doc ->> 'sensor_id', NULL) AS sensor_id,
        if(json_type(doc, '$.zone') = 'VARCHAR', doc ->> 'zone', NULL) AS zone,
        if(json_type(doc, '$.meter_id') = 'VARCHAR', doc ->> 'meter_id', NULL) AS meter_id,
        if(json_type(doc, '$.ward_id') = 'VARCHAR', doc ->> 'ward_id', NULL) AS ward_id,
        if(json_type(doc, '$.junction_id') = 'VARCHAR', doc ->> 'junction_id', NULL) AS junction_id,
        if(json_type(doc, '$.timestamp') = 'VARCHAR', doc ->> 'timestamp', NULL) AS "timestamp",
        if(json_type(doc, '$.route_name') = 'VARCHAR', doc ->> 'route_name', NULL) AS route_name,
        if(json_type(doc, '$.terminal') = 'VARCHAR', doc ->> 'terminal', NULL) AS terminal,
        if(json_type(doc, '$.scheduled_arrival_time') = 'VARCHAR',
           doc ->> 'scheduled_arrival_time', NULL) AS scheduled_arrival_time,
        if(json_type(doc, '$.original_topic') = 'VARCHAR', doc ->> 'original_topic', NULL) AS original_topic,
        if(json_type(doc, '$.error_type') = 'VARCHAR', doc ->> 'error_type', NULL) AS error_type,
        if(json_type(doc, '$.signal_phase') = 'VARCHAR', doc ->> 'signal_phase', NULL) AS signal_phase,
        if(json_type(doc, '$.cycle_number') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'cycle_number' AS DOUBLE)),
           doc ->> 'cycle_number', NULL)::DOUBLE AS cycle_number,
        if(json_type(doc, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'lat' AS DOUBLE)),
           doc ->> 'lat', NULL)::DOUBLE AS lat,
        if(json_type(doc, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'lon' AS DOUBLE)),
           doc ->> 'lon', NULL)::DOUBLE AS lon,
        if(json_type(doc, '$.speed_kmh') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'speed_kmh' AS DOUBLE)),
           doc ->> 'speed_kmh', NULL)::DOUBLE AS speed_kmh,
        if(json_type(doc, '$.occupancy_pct') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'occupancy_pct' AS DOUBLE)),
           doc ->> 'occupancy_pct', NULL)::DOUBLE AS occupancy_pct,
        if(json_type(doc, '$.pm25') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'pm25' AS DOUBLE)),
           doc ->> 'pm25', NULL)::DOUBLE AS pm25,
        if(json_type(doc, '$.pm10') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'pm10' AS DOUBLE)),
           doc ->> 'pm10', NULL)::DOUBLE AS pm10,
        if(json_type(doc, '$.no2') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'no2' AS DOUBLE)),
           doc ->> 'no2', NULL)::DOUBLE AS no2,
        if(json_type(doc, '$.aqi') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'aqi' AS DOUBLE)),
           doc ->> 'aqi', NULL)::DOUBLE AS aqi,
        if(json_type(doc, '$.kwh_reading') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'kwh_reading' AS DOUBLE)),
           doc ->> 'kwh_reading', NULL)::DOUBLE AS kwh_reading,
        if(json_type(doc, '$.voltage') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'voltage' AS DOUBLE)),
           doc ->> 'voltage', NULL)::DOUBLE AS voltage,
        if(json_type(doc, '$.power_factor') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'power_factor' AS DOUBLE)),
           doc ->> 'power_factor', NULL)::DOUBLE AS power_factor,
        if(json_type(doc, '$.vehicle_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'vehicle_count' AS DOUBLE)),
           doc ->> 'vehicle_count', NULL)::DOUBLE AS vehicle_count,
        if(json_type(doc, '$.avg_wait_sec') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND isfinite(try_cast(doc ->> 'avg_wait_sec' AS DOUBLE)),
           doc ->> 'avg_wait_sec', NULL)::DOUBLE AS avg_wait_sec
    FROM topic_documents
)
SELECT *,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
             AND "timestamp" NOT LIKE '0000%'
            THEN try_cast(regexp_replace("timestamp", '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - to_minutes(CASE "timestamp"[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                              * coalesce(60 * try_cast("timestamp"[-5:-4] AS INT)
                                         + try_cast("timestamp"[-2:] AS INT), 0))
       END AS event_time
FROM fields
