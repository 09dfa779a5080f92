SELECT study_uid AS study_instance_uid, series_uid AS series_instance_uid,
       struct_extract(min((
           [{'sop': sop, 'value': v} FOR v IN [COLUMNS(* EXCLUDE (study_uid, series_uid, sop))] IF v IS NOT NULL]
       )[1]), 'value'),
       count(*) AS instance_count
FROM (
    SELECT study_uid, series_uid, sop_instance_uid AS sop, modality, sop_class_uid,
           coalesce(slice_thickness, shared_thickness) AS slice_thickness,
           coalesce(ctdi_vol, shared_ctdi) AS ctdi_vol,
           coalesce(repetition_time, shared_repetition) AS repetition_time,
           coalesce(echo_time, shared_echo) AS echo_time,
           exposure_time, xray_tube_current, contrast_bolus_agent, scan_options,
           study_time, series_time, acquisition_time
    FROM instances
)
GROUP BY study_uid, series_uid
