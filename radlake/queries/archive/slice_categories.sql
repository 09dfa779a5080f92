SELECT manufacturer_group, modality,
       if(slice_thickness <= slice_category_thin, 'thin',
          if(slice_thickness <= slice_category_std, 'standard', 'thick')) AS slice_category,
       count(*) AS series_count
FROM configured_volumes
GROUP BY ALL
