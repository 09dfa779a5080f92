"""Raw table column names and payload field definitions.

To curate another tag, add a ``Field``: extraction, aggregation and the
output table schema are all derived from these lists.
"""

from __future__ import annotations

from radlake.functions.payload import Field

STUDY_UID_COL = "study_instance_uid"
SERIES_UID_COL = "series_instance_uid"
INSTANCE_UID_COL = "sop_instance_uid"
PAYLOAD_COL = "dicom_payload"
INGESTION_TIMESTAMP_COL = "_ingestion_timestamp"

SERIES_KEY = (STUDY_UID_COL, SERIES_UID_COL)
ID_COLUMNS = (STUDY_UID_COL, SERIES_UID_COL, INSTANCE_UID_COL)
RAW_COLUMNS = (*ID_COLUMNS, PAYLOAD_COL, INGESTION_TIMESTAMP_COL)

# All tag ids come from the DICOM data dictionary (PS3.6).
ID_FIELDS = (
    Field(STUDY_UID_COL, "0020000D"),
    Field(SERIES_UID_COL, "0020000E"),
    Field(INSTANCE_UID_COL, "00080018"),
)
SERIES_KEY_FIELDS = ID_FIELDS[:2]
UNTRIMMED_ID_FIELDS = tuple(field.but(kind="raw") for field in ID_FIELDS)

SERIES_FIELDS = (
    Field("modality", "00080060"),
    Field("manufacturer", "00080070"),
    Field("manufacturer_model_name", "00081090"),
    Field("station_name", "00081010"),
    Field("body_part_examined", "00180015"),
    Field("protocol_name", "00181030"),
    Field("study_date", "00080020", "date"),
    Field("series_date", "00080021", "date"),
    Field("acquisition_date", "00080022", "date"),
    Field("patient_age", "00101010"),
    Field("patient_sex", "00100040"),
    Field("slice_thickness", "00180050", "double"),
    Field("spacing_between_slices", "00180088", "double"),
    Field("kvp", "00180060", "double"),
    Field("repetition_time", "00180080", "double"),
    Field("echo_time", "00180081", "double"),
    Field("flip_angle", "00181314", "double"),
    Field("magnetic_field_strength", "00180087", "double"),
    Field("pixel_spacing_row", "00280030", "double", element=0),
    Field("pixel_spacing_col", "00280030", "double", element=1),
    Field("image_position_x", "00200032", "double", element=0),
    Field("image_position_y", "00200032", "double", element=1),
    Field("image_position_z", "00200032", "double", element=2),
    Field("image_type", "00080008", "list"),
    Field("photometric_interpretation", "00280004"),
    Field("rows_px", "00280010", "int"),
    Field("columns_px", "00280011", "int"),
)
CORE_FIELDS = (*ID_FIELDS, *SERIES_FIELDS)

# Fields that each hold one component of a multi-valued tag.
COMPONENT_FIELDS = tuple(
    field
    for field in SERIES_FIELDS
    if field.path in {f.path for f in SERIES_FIELDS if f.element}
)

# Additional fields needed for dose, contrast and timing analyses.
ADDITIONAL_FIELDS = (
    Field("sop_class_uid", "00080016"),
    Field("ctdi_vol", "00189345", "double"),
    Field("exposure_time", "00181150", "int"),
    Field("xray_tube_current", "00181151", "int"),
    Field("contrast_bolus_agent", "00180010"),
    Field("scan_options", "00180022", "list"),
    Field("study_time", "00080030"),
    Field("series_time", "00080031"),
    Field("acquisition_time", "00080032"),
    Field("institution_name", "00080080"),
    Field("utc_offset", "00080201"),
)

DIRECT_IDENTIFIERS = (
    Field("patient_name", "00100010", "person_name"),
    Field("referring_physician_name", "00080090", "person_name"),
    Field("operators_name", "00081070", "person_name"),
    Field("patient_id", "00100020"),
    Field("accession_number", "00080050"),
)

_DESCRIPTION_FIELDS = (
    Field("study_description", "00081030"),
    Field("series_description", "0008103E"),
    Field("image_comments", "00204000"),
)

FIELDS_BY_NAME = {
    f.name: f
    for f in (
        *CORE_FIELDS,
        *ADDITIONAL_FIELDS,
        *DIRECT_IDENTIFIERS,
        *_DESCRIPTION_FIELDS,
    )
}

# Entered manually at the scanner, so these may contain PHI such as a patient's name or id.
FREE_TEXT_FIELDS = (FIELDS_BY_NAME["protocol_name"], *_DESCRIPTION_FIELDS)

SHARED_GROUP = "52009229"
FRAME_GROUPS = "52009230"

# Tag path of each parameter within a functional group of a multi-frame object.
GROUP_PATHS = {
    "slice_thickness": "00289110 > 00180050",
    "ctdi_vol": "00189321 > 00189345",
    "tube_current_ma": "00189321 > 00189330",
    "repetition_time": "00189112 > 00180080",
    "echo_time": "00189114 > 00189082",
}

# Series and additional fields, falling back to the shared functional group for multi-frame objects.
EXTENDED_FIELDS = tuple(
    (
        field.but(fallback=f"{SHARED_GROUP} > {GROUP_PATHS[field.name]}")
        if field.name in GROUP_PATHS
        else field
    )
    for field in (*SERIES_FIELDS, *ADDITIONAL_FIELDS)
)


def get_fields(*names: str) -> list[Field]:
    """Look up fields by name, raising ``ValueError`` for unknown names."""
    unknown = [name for name in names if name not in FIELDS_BY_NAME]
    if unknown:
        raise ValueError(
            f"Unknown payload fields {unknown}; known are {sorted(FIELDS_BY_NAME)}"
        )
    return [FIELDS_BY_NAME[name] for name in names]
