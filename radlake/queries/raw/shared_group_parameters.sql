SELECT study_instance_uid, series_instance_uid, sop_instance_uid, shared_thickness AS slice_thickness_shared,
       shared_ctdi AS ctdi_vol_shared, shared_echo AS effective_echo_time
FROM instances
WHERE sop_class_uid SIMILAR TO '\Q1.2.840.10008.5.1.4.1.1.\E(2\.1|2\.2|4\.1|4\.4|128\.1)'
