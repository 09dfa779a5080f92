SELECT study_uid AS study_instance_uid, series_uid AS series_instance_uid, sop_uid AS sop_instance_uid,
       modality, manufacturer, manufacturer_model_name, station_name, body_part_examined, protocol_name,
       study_date, series_date, acquisition_date, patient_age, patient_sex, slice_thickness,
       spacing_between_slices, kvp, repetition_time, echo_time, flip_angle, magnetic_field_strength,
       pixel_spacing_row, pixel_spacing_col, image_position_x, image_position_y, image_position_z,
       image_type, photometric_interpretation, rows_px, columns_px, _ingestion_timestamp
FROM instances
