SELECT tag_id, keyword AS tag_keyword, attribute_name AS tag_name, value_representation AS vr
FROM usable_attributes
WHERE keyword IN ('Modality', 'Manufacturer', 'SliceThickness', 'ImageType', 'BodyPartExamined',
                  'KVP', 'ContrastBolusVolume')
