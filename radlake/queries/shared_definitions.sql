-- Definitions that the DuckDB statements share. They are written for plainness, not
-- speed, and have no code in common with the Spark jobs that they check.
WITH RECURSIVE

-- Every distinct payload or landed line that is a JSON object.
payloads AS (
    SELECT md5(text) AS payload_id, text AS body
    FROM (SELECT dicom_payload AS text FROM raw_instances UNION SELECT line_text FROM landing_lines)
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
),

-- Every key at any depth, with the keys and item numbers that lead to it.
nodes AS (
    SELECT payload_id, entry.key AS path, []::BIGINT[] AS items, entry.value AS body
    FROM (SELECT payload_id, unnest(map_entries(body::JSON::MAP(VARCHAR, JSON))) AS entry FROM payloads)
    UNION ALL
    SELECT payload_id, path || '/' || entry.key, items || [place - 1], entry.value
    FROM (
        SELECT payload_id, path, items, place, unnest(map_entries(item::MAP(VARCHAR, JSON))) AS entry
        FROM (
            SELECT payload_id, path, items,
                   unnest(body -> '$.Value[*]') AS item,
                   generate_subscripts(body -> '$.Value[*]', 1) AS place
            FROM nodes
            WHERE (body ->> 'vr') = 'SQ'
        )
        WHERE json_type(item) = 'OBJECT'
    )
),

-- Every element of every tag, read in each of the ways there are.
elements AS (
    SELECT payload_id, path, items, vr, place, written,
           trim(written, ' ') AS as_text,
           CASE WHEN regexp_full_match(as_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(as_text AS DOUBLE))
                THEN try_cast(as_text AS DOUBLE) END AS as_double,
           CASE WHEN regexp_full_match(as_text, '[+-]?\d+') THEN try_cast(as_text AS INT) END AS as_int,
           regexp_replace(as_text, '[./-]', '', 'g') AS date_digits,
           CASE WHEN regexp_full_match(date_digits, '\d{8}') AND date_digits >= '0001'
                THEN try_strptime(date_digits, '%Y%m%d')::DATE END AS as_date,
           regexp_replace(written, '[: ]', '', 'g') AS clock,
           CASE WHEN regexp_full_match(clock, '([01]\d|2[0-3])[0-5]\d[0-5]\d(\.\d{1,6})?')
                THEN try_cast(clock[1:2] || ':' || clock[3:4] || ':' || clock[5:] AS TIME) END AS as_time,
           CASE WHEN regexp_full_match(as_text, '\d{14}(\.\d{1,6})?') AND as_text >= '0001'
                THEN try_strptime(as_text, ['%Y%m%d%H%M%S', '%Y%m%d%H%M%S.%f']) END AS as_datetime
    FROM (
        SELECT payload_id, path, items, body ->> 'vr' AS vr,
               unnest(body ->> '$.Value[*]') AS written,
               generate_subscripts(body ->> '$.Value[*]', 1) AS place
        FROM nodes
    )
),

-- First elements that are reached through first items only.
firsts AS (
    SELECT * FROM elements WHERE place = 1 AND coalesce(list_max(items), 0) = 0
),

scalar_fields AS (
    SELECT payload_id,
           max(as_text) FILTER (path = '0020000D') AS study_uid,
           max(as_text) FILTER (path = '0020000E') AS series_uid,
           max(as_text) FILTER (path = '00080018') AS sop_uid,
           max(written) FILTER (path = '0020000D') AS study_written,
           max(written) FILTER (path = '0020000E') AS series_written,
           max(written) FILTER (path = '00080018') AS sop_written,
           max(as_text) FILTER (path = '00080060') AS modality,
           max(as_text) FILTER (path = '00080070') AS manufacturer,
           max(as_text) FILTER (path = '00081090') AS manufacturer_model_name,
           max(as_text) FILTER (path = '00081010') AS station_name,
           max(as_text) FILTER (path = '00180015') AS body_part_examined,
           max(as_text) FILTER (path = '00181030') AS protocol_name,
           max(as_date) FILTER (path = '00080020') AS study_date,
           max(as_date) FILTER (path = '00080021') AS series_date,
           max(as_date) FILTER (path = '00080022') AS acquisition_date,
           max(as_text) FILTER (path = '00101010') AS patient_age,
           max(as_text) FILTER (path = '00100040') AS patient_sex,
           max(as_double) FILTER (path = '00180050') AS slice_thickness,
           max(as_double) FILTER (path = '00180088') AS spacing_between_slices,
           max(as_double) FILTER (path = '00180060') AS kvp,
           max(as_double) FILTER (path = '00180080') AS repetition_time,
           max(as_double) FILTER (path = '00180081') AS echo_time,
           max(as_double) FILTER (path = '00181314') AS flip_angle,
           max(as_double) FILTER (path = '00180087') AS magnetic_field_strength,
           max(as_text) FILTER (path = '00280004') AS photometric_interpretation,
           max(as_int) FILTER (path = '00280010') AS rows_px,
           max(as_int) FILTER (path = '00280011') AS columns_px,
           max(as_text) FILTER (path = '00080016') AS sop_class_uid,
           max(as_text) FILTER (path = '00080030') AS study_time,
           max(as_text) FILTER (path = '00080031') AS series_time,
           max(as_text) FILTER (path = '00080032') AS acquisition_time,
           max(as_text) FILTER (path = '00180010') AS contrast_bolus_agent,
           max(as_double) FILTER (path = '00181041') AS contrast_bolus_volume,
           max(as_double) FILTER (path = '00189345') AS ctdi_vol,
           max(as_int) FILTER (path = '00181150') AS exposure_time,
           max(as_int) FILTER (path = '00181151') AS xray_tube_current,
           max(as_text) FILTER (path = '00100020') AS patient_id,
           max(as_double) FILTER (path = '52009229/00289110/00180050') AS shared_thickness,
           max(as_double) FILTER (path = '52009229/00189321/00189345') AS shared_ctdi,
           max(as_double) FILTER (path = '52009229/00189321/00189330') AS shared_current,
           max(as_double) FILTER (path = '52009229/00189112/00180080') AS shared_repetition,
           max(as_double) FILTER (path = '52009229/00189114/00189082') AS shared_echo
    FROM firsts
    GROUP BY ALL
),

multi_valued_fields AS (
    SELECT payload_id,
           max(as_double) FILTER (path = '00280030' AND place = 1) AS pixel_spacing_row,
           max(as_double) FILTER (path = '00280030' AND place = 2) AS pixel_spacing_col,
           max(as_double) FILTER (path = '00200032' AND place = 1) AS image_position_x,
           max(as_double) FILTER (path = '00200032' AND place = 2) AS image_position_y,
           max(as_double) FILTER (path = '00200032' AND place = 3) AS image_position_z
    FROM elements
    GROUP BY ALL
),

payload_fields AS (
    SELECT * EXCLUDE (body), true AS is_object,
           CASE json_type(body, '$.00080008.Value')
               WHEN 'ARRAY' THEN body ->> '$.00080008.Value[*]' END AS image_type,
           CASE json_type(body, '$.00180022.Value')
               WHEN 'ARRAY' THEN body ->> '$.00180022.Value[*]' END AS scan_options,
           len(json_keys(body)) AS tag_count
    FROM payloads
    LEFT JOIN scalar_fields USING (payload_id)
    LEFT JOIN multi_valued_fields USING (payload_id)
),

-- Raw rows with their fields. study_uid, series_uid and sop_uid are the payload's ids.
instances AS (
    SELECT *
    FROM (
        SELECT * EXCLUDE (dicom_payload), md5(dicom_payload) AS payload_id,
               1 = row_number() OVER (
                   PARTITION BY sop_instance_uid
                   ORDER BY _ingestion_timestamp DESC, dicom_payload DESC,
                            study_instance_uid DESC, series_instance_uid DESC
               ) AS is_current
        FROM raw_instances
    )
    LEFT JOIN payload_fields USING (payload_id)
),

-- One row per raw row and top-level key.
instance_tags AS (
    SELECT study_instance_uid, series_instance_uid, sop_instance_uid, study_uid, series_uid,
           payload_id, is_current, modality, manufacturer, body, path AS tag_key,
           upper(path) AS tag_id, body ->> 'vr' AS vr, body ->> '$.Value[0]' AS written
    FROM instances JOIN nodes USING (payload_id)
    WHERE len(items) = 0
),

landed AS (
    SELECT *, sop_written AS sop_instance_uid, landed_at AS _ingestion_timestamp,
           study_uid IS NOT NULL AND series_uid IS NOT NULL AND sop_uid IS NOT NULL AS is_loaded
    FROM (SELECT *, md5(line_text) AS payload_id FROM landing_lines WHERE source_file LIKE '%.jsonl')
    LEFT JOIN payload_fields USING (payload_id)
),

-- Series of the raw rows, of the loaded lines, and of both together.
rolled_up AS NOT MATERIALIZED (
    SELECT scope, study_uid, series_uid, count(*) AS instance_count, max(arrived) AS _last_ingestion_timestamp,
           struct_extract(min(COLUMNS(* EXCLUDE (scope, study_uid, series_uid, arrived))), 'value')
    FROM (
        -- Each value that is there, behind the instance id by which the first one is picked.
        SELECT scope, study_uid, series_uid, _ingestion_timestamp AS arrived,
               CASE WHEN image_type IS NOT NULL THEN {
                   'instance': sop_instance_uid,
                   'nulls_first': [coalesce('1' || e, '0') FOR e IN image_type],
                   'value': image_type
               } END AS image_type,
               ([{'instance': sop_instance_uid, 'value': v} FOR v IN [COLUMNS([
                   'modality', 'manufacturer', 'manufacturer_model_name', 'station_name', 'body_part_examined',
                   'protocol_name', 'study_date', 'series_date', 'acquisition_date', 'patient_age', 'patient_sex',
                   'slice_thickness', 'spacing_between_slices', 'kvp', 'repetition_time', 'echo_time',
                   'flip_angle', 'magnetic_field_strength', 'pixel_spacing_row', 'pixel_spacing_col',
                   'image_position_x', 'image_position_y', 'image_position_z', 'photometric_interpretation',
                   'rows_px', 'columns_px', 'contrast_bolus_volume'
               ])] IF v IS NOT NULL])[1]
        FROM (
            SELECT 'raw' AS scope, * FROM instances
            UNION ALL BY NAME SELECT 'both' AS scope, * FROM instances
            UNION ALL BY NAME SELECT 'landed' AS scope, * FROM landed WHERE is_loaded
            UNION ALL BY NAME SELECT 'both' AS scope, * FROM landed WHERE is_loaded
        )
    )
    GROUP BY scope, study_uid, series_uid
),

-- The coded items in the content trees of current dose reports.
content_items AS (
    SELECT payload_id, items[:-2] AS position,
           max(as_text) FILTER (path LIKE '%/0040A043/00080100') AS code,
           max(as_double) FILTER (path LIKE '%/0040A300/0040A30A') AS number,
           max(as_text) FILTER (path LIKE '%/0040A168/00080104') AS meaning
    FROM elements
    WHERE regexp_full_match(path, '(0040A730/)+0040A(043|300|168)/\w{8}') AND items[-1] = 0 AND place = 1
    GROUP BY ALL
    HAVING max(as_text) FILTER (path LIKE '%/0040A043/00080102') = 'DCM'
),

dose_events AS (
    SELECT sop_instance_uid, study_instance_uid, patient_id,
           row_number() OVER (PARTITION BY sop_instance_uid ORDER BY event.position) - 1 AS event_idx,
           first(below.number ORDER BY below.position) FILTER (below.code = '113830') AS ctdi_vol,
           first(below.number ORDER BY below.position) FILTER (below.code = '113838') AS dlp,
           first(below.number ORDER BY below.position) FILTER (below.code = '113733') AS kvp,
           first(below.meaning ORDER BY below.position) FILTER (below.code = '113819') AS phantom_type
    FROM instances
    JOIN content_items AS event USING (payload_id)
    LEFT JOIN content_items AS below
        ON below.payload_id = event.payload_id
        AND len(below.position) > len(event.position)
        AND below.position[:len(event.position)] = event.position
    WHERE is_current AND modality = 'SR' AND sop_class_uid = '1.2.840.10008.5.1.4.1.1.88.67'
        AND event.code = '113820'
    GROUP BY sop_instance_uid, study_instance_uid, patient_id, event.position
),

vendor_words (place, word, vendor) AS (
    VALUES (1, 'GE', 'GE'), (2, 'SIEMENS', 'SIEMENS'), (3, 'PHILIPS', 'PHILIPS'),
           (4, 'CANON', 'CANON'), (5, 'TOSHIBA', 'CANON'), (6, 'HITACHI', 'HITACHI'),
           (7, 'FUJI', 'FUJIFILM')
),

-- A dose region applies if the upper-cased body part fits all patterns of one of its rows.
dose_regions (place, patterns, region, drl_mgy) AS (
    VALUES (1, ['%CHEST%', '%ABDOMEN%', '%PELVIS%'], 'CHEST_ABDOMEN_PELVIS', NULL::DOUBLE),
           (2, ['%CAP%'], 'CHEST_ABDOMEN_PELVIS', NULL),
           (3, ['%ABDOMEN%', '%PELVIS%'], 'ABDOMEN_PELVIS', 25),
           (4, ['ABD%PEL%'], 'ABDOMEN_PELVIS', 25),
           (5, ['%CHEST%'], 'CHEST', 14),
           (6, ['%THORAX%'], 'CHEST', 14),
           (7, ['%ABDOMEN%'], 'ABDOMEN', 25),
           (8, ['%HEAD%'], 'HEAD', 60),
           (9, ['%BRAIN%'], 'HEAD', 60)
),

-- The series index, with the readings that several questions need.
archive AS (
    SELECT * REPLACE (
               CASE WHEN isfinite(slice_thickness) THEN slice_thickness END AS slice_thickness,
               CASE WHEN isfinite(kvp) THEN kvp END AS kvp,
               CASE WHEN isfinite(ctdi_vol) THEN ctdi_vol END AS ctdi_vol,
               CASE WHEN isfinite(repetition_time) THEN repetition_time END AS repetition_time,
               CASE WHEN isfinite(echo_time) THEN echo_time END AS echo_time,
               CASE WHEN isfinite(flip_angle) THEN flip_angle END AS flip_angle
           ),
           len([e FOR e IN image_type IF e IS NULL OR e IN ('LOCALIZER', 'SCOUT')]) = 0 AS scout_free,
           coalesce(
               (SELECT arg_min(vendor, place) FROM vendor_words WHERE contains(upper(manufacturer), word)),
               manufacturer
           ) AS vendor,
           coalesce(
               (SELECT arg_min(region, place) FROM dose_regions
                WHERE list_bool_and([upper(body_part_examined) LIKE p FOR p IN patterns])),
               upper(body_part_examined)
           ) AS dose_region,
           upper(body_part_examined) AS part,
           CASE
               WHEN part LIKE '%CAP%' OR list_bool_and([w IN part FOR w IN ['CHEST', 'ABDOMEN', 'PELVIS']])
                   THEN 'CHEST_ABDOMEN_PELVIS'
               WHEN regexp_matches(part, 'ABDOMEN.*PELVIS|PELVIS.*ABDOMEN|^ABD.*PEL') THEN 'ABDOMEN_PELVIS'
               WHEN regexp_matches(part, 'CHEST|THORAX') THEN 'CHEST'
               WHEN regexp_matches(part, 'ABDOMEN|^ABD') THEN 'ABDOMEN'
               WHEN regexp_matches(part, 'PELVIS') THEN 'PELVIS'
               WHEN regexp_matches(part, 'HEAD|BRAIN|^CRANIUM$') THEN 'HEAD'
               WHEN regexp_matches(part, 'NECK|CERVICAL') THEN 'NECK'
               WHEN regexp_matches(part, 'SPINE|LUMBAR|THORACIC') THEN 'SPINE'
               WHEN regexp_matches(part, 'KNEE') THEN 'KNEE'
               WHEN regexp_matches(part, 'SHOULDER') THEN 'SHOULDER'
               WHEN regexp_matches(part, 'LIVER') THEN 'LIVER'
               WHEN regexp_matches(part, 'HEART|CARDIAC') THEN 'HEART'
               ELSE part
           END AS body_region,
           regexp_full_match(patient_age, ' *\d+ *[YMWD]? *') AS has_age,
           CASE WHEN has_age THEN try_cast(regexp_extract(patient_age, '\d+') AS INT) END AS age_number,
           CASE WHEN has_age THEN nullif(regexp_extract(patient_age, '[YMWD]'), '') END AS age_unit,
           CASE WHEN coalesce(age_unit, 'Y') = 'Y' THEN age_number END AS age_years,
           try_cast(age_number::BIGINT * MAP {'Y': 365, 'M': 30, 'W': 7, 'D': 1}[age_unit] AS INT) AS age_days,
           regexp_replace(acquisition_time, '[: ]', '', 'g') AS clock,
           CASE WHEN regexp_full_match(clock, '([01]\d|2[0-3])[0-5]\d[0-5]\d(\.\d{1,6})?')
                THEN try_strptime(clock[1:6], '%H%M%S')::TIME END AS acquired_second
    FROM archive_series
),

ct_visits AS (
    SELECT station_name, study_instance_uid,
           min(study_date + acquired_second) AS started, max(study_date + acquired_second) AS finished
    FROM archive
    WHERE modality = 'CT' AND study_date IS NOT NULL AND acquired_second IS NOT NULL
    GROUP BY ALL
),

thin_chest_cohort AS (
    SELECT * FROM archive
    WHERE modality = 'CT' AND scout_free AND regexp_matches(part, 'CHEST|THORAX')
        AND age_years BETWEEN 50 AND 70 AND year(study_date) BETWEEN 2022 AND 2024
        AND regexp_matches(upper(manufacturer), 'GE|SIEMENS') AND slice_thickness <= 1
        AND NOT regexp_matches(upper(protocol_name), 'TRAUMA|EMERGEN')
),

valid_rules_by_edition AS (
    SELECT *, signal_source || ' ' || match_operator AS test, string_split(match_value, ',') AS listed
    FROM (
        SELECT false AS is_revised, * FROM series_type_rules
        UNION ALL SELECT true, * FROM series_type_rules_revised
    )
    WHERE match_value IS NOT NULL AND series_type IS NOT NULL AND priority IS NOT NULL
        AND (test IN ('image_type_class equals', 'image_type_class in', 'series_description like',
                      'modality in', 'modality not_in')
             OR test = 'image_count_thickness lt_and'
                 AND regexp_full_match(match_value, '[+-]?\d+\|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
),

-- Every pair of a series and a rule of either edition that matches it. The archive's series have no scope.
matches_by_edition AS NOT MATERIALIZED (
    SELECT is_revised, is_archive, scope, study_uid, series_uid, rule_id, series_type,
           1 = row_number() OVER (
               PARTITION BY is_revised, is_archive, scope, study_uid, series_uid ORDER BY priority, rule_id
           ) AS wins
    FROM (
        SELECT false AS is_archive, scope, study_uid, series_uid,
               image_type, protocol_name, modality, instance_count, slice_thickness
        FROM rolled_up
        UNION ALL
        SELECT true, NULL, study_instance_uid, series_instance_uid,
               image_type, protocol_name, modality, instance_count, slice_thickness
        FROM archive
    )
    JOIN valid_rules_by_edition ON CASE test
        WHEN 'image_type_class equals' THEN upper(image_type[3]) = match_value
        WHEN 'image_type_class in' THEN list_contains(listed, upper(image_type[3]))
        WHEN 'series_description like' THEN upper(protocol_name) LIKE match_value
        WHEN 'modality in' THEN list_contains(listed, modality)
        WHEN 'modality not_in' THEN NOT list_contains(listed, modality)
        ELSE instance_count <= try_cast(split_part(match_value, '|', 1) AS HUGEINT)
            AND slice_thickness > try_cast(split_part(match_value, '|', 2) AS DOUBLE)
    END
),

valid_rules AS (
    SELECT * FROM valid_rules_by_edition WHERE NOT is_revised
),

rule_matches AS NOT MATERIALIZED (
    SELECT * FROM matches_by_edition WHERE NOT is_revised
),

built_series AS (
    SELECT s.*, s.study_uid AS study_instance_uid, s.series_uid AS series_instance_uid,
           coalesce(m.series_type, 'other') AS series_type
    FROM rolled_up AS s
    LEFT JOIN rule_matches AS m
        ON m.wins AND m.scope = s.scope
        AND m.study_uid IS NOT DISTINCT FROM s.study_uid AND m.series_uid IS NOT DISTINCT FROM s.series_uid
),

archive_matches AS (
    SELECT study_uid AS study_instance_uid, series_uid AS series_instance_uid, rule_id, series_type, wins
    FROM rule_matches
    WHERE is_archive
),

classified_archive AS (
    SELECT archive.*, coalesce(series_type, 'other') AS series_type
    FROM archive
    LEFT JOIN (FROM archive_matches WHERE wins) USING (study_instance_uid, series_instance_uid)
),

-- Volumetric series with a thickness, each with the one configuration row that applies to it.
configured_volumes AS (
    SELECT s.slice_thickness, c.*
    FROM classified_archive AS s
    JOIN (
        SELECT * REPLACE (
            if(isfinite(threshold_value), threshold_value, NULL) AS threshold_value,
            if(isfinite(slice_category_thin), slice_category_thin, NULL) AS slice_category_thin,
            if(isfinite(slice_category_std), slice_category_std, NULL) AS slice_category_std
        )
        FROM manufacturer_config
    ) AS c
        ON c.modality = s.modality AND upper(s.manufacturer) LIKE upper(c.manufacturer_pattern)
    WHERE series_type = 'volumetric' AND slice_thickness IS NOT NULL AND parameter_name = 'slice_thickness'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY study_instance_uid, series_instance_uid
        ORDER BY length(manufacturer_pattern) DESC, manufacturer_pattern, manufacturer_group,
                 slice_category_thin, slice_category_std, threshold_value
    )
),

usable_attributes AS (
    SELECT *, upper(regexp_replace(tag_text, '[(),]', '', 'g')) AS tag_id
    FROM tag_attributes
    WHERE tag_text LIKE '%(%' AND keyword <> ''
),

dictionary AS (
    SELECT tag_id, keyword, attribute_name FROM usable_attributes
    QUALIFY 1 = row_number() OVER (PARTITION BY tag_id ORDER BY keyword, attribute_name NULLS LAST)
)
