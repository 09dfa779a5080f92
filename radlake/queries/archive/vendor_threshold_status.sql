SELECT study_instance_uid, series_instance_uid, manufacturer, slice_thickness,
       if(manufacturer IS NOT NULL AND slice_thickness <= if(manufacturer ILIKE '%philips%', 0.8, 0.425),
          'qualifying', 'not qualifying') AS qualification_status
FROM archive
WHERE scout_free AND modality = 'CT'
