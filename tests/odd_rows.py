"""Awkward rows for every table. All of them, the corrupted text too, are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    AXIAL,
    DOSE_REPORT,
    ENHANCED_CT,
    arrow_table,
    content_item,
    dose_report,
    instance,
    line,
    payload,
    referencing_instance,
    sequence,
    series_row,
    tag,
    tube_current,
)

_VALID_PAYLOAD = payload("whole", modality="CT")

INVALID_PAYLOADS = [
    "",
    "   ",
    "\t",
    "null",
    "17",
    '"text"',
    "gateway timeout",
    _VALID_PAYLOAD[:-1],
    _VALID_PAYLOAD[:40],
    f"[{_VALID_PAYLOAD}]",
    f"{_VALID_PAYLOAD} junk",
    f"{_VALID_PAYLOAD}}}",
    f"{_VALID_PAYLOAD}]}}",
    f"{_VALID_PAYLOAD}{_VALID_PAYLOAD}",
    f"{_VALID_PAYLOAD},{_VALID_PAYLOAD}",
    _VALID_PAYLOAD.replace('"', "'"),
    _VALID_PAYLOAD.replace('"CT"', "CT"),
]

_MALFORMED_TAGS = {
    "00080060": {"vr": "CS", "Value": "CT"},
    "00080070": {"vr": "LO", "Value": '["GE"]'},
    "00081010": "just text",
    "00180010": None,
    "00180050": [tag("5")],
    "00080008": {"vr": "CS", "Value": {"0": "SCOUT"}},
    "00081110": {"vr": "SQ"},
    "00181030": {"Value": ["no vr"]},
    "7fe00010": {"vr": "OW", "BulkDataURI": "somewhere", "Value": [1]},
    "00420011": {"vr": "OB", "BulkDataURI": None, "Value": []},
    "00200011": tag(True, vr="IS"),
    "00200012": tag([1, 2], vr="IS"),
    "00200013": tag(None, 3, vr="IS"),
    "00204000": tag('{"looks": "like JSON"}', "a,b"),
}


def _frame(thickness) -> dict:
    return {"00289110": sequence({"00180050": tag(thickness, vr="DS")})}


def _enhanced_ct_instance(
    sop: str, shared_current, *frame_currents, **overrides
) -> dict:
    groups = {
        "52009229": sequence(tube_current(shared_current)),
        "52009230": sequence(*map(tube_current, frame_currents)),
    }
    return instance(
        sop, "odd", tags=groups, **{**ENHANCED_CT, "image_type": AXIAL, **overrides}
    )


def _nested_event(depth: int) -> dict:
    item = content_item("113820", content_item("113838", number="7.5"))
    for _ in range(depth):
        item = content_item("G1", item, scheme="99LOCAL")
    return item


def edge_case_instances() -> list[dict]:
    patient_name = {"Alphabetic": " Quill ^Ada"}
    private_tags = {
        "00190010": tag("OTHER"),
        "0019100A": tag("foreign"),
        "00190012": tag("GEMS_ACQU_01"),
        "0019120A": tag(" own "),
        "0019001f": tag(" Lower Case "),
        "00191f01": tag({"Alphabetic": "é"}),
        "0029FF01": tag(7),
        "00290001": tag("no slot"),
        "00291002": tag(None),
    }
    typed_tags = {
        "00080022": tag("2024/02/29", vr="DA"),
        "00080020": tag("20230229", vr="DA"),
        "00080032": tag("240000", vr="TM"),
        "0008002A": tag(" 20240310023000.5 ", vr="DT"),
        "00280010": tag("2147483648", vr="US"),
        "00180050": tag("1e999", vr="DS"),
        "00180060": tag("NaN", vr="DS"),
    }
    event = content_item(
        "113820",
        content_item("113830", number="9", scheme="99LOCAL"),
        content_item("G1", content_item("113830", number="n/a"), scheme="99LOCAL"),
        content_item("113830", number="3"),
        content_item("113820", content_item("113838", number=40.5)),
        content_item("113819", meaning=" head "),
    )
    groups = {
        "52009229": sequence(_frame("2")),
        "52009230": sequence(_frame("1"), {}, _frame("x"), 5),
    }
    escaped_payload = referencing_instance("escaped", "c0")["dicom_payload"].replace(
        "00081140", "\\u00300081140"
    )
    return [
        *(
            instance(f"broken{n}", "odd", text=text)
            for n, text in enumerate([*INVALID_PAYLOADS, "{}"])
        ),
        instance("misshapen", "odd", tags=_MALFORMED_TAGS),
        instance("typed", "odd", tags=typed_tags),
        instance(
            "spaced", "odd", text=f" {json.dumps(json.loads(payload(modality='É ')))} "
        ),
        instance("escaped", "odd", text=escaped_payload),
        instance("blank", "blank", modality="", manufacturer=" ", image_type=[]),
        instance(
            "leak",
            "odd",
            patient_name=patient_name,
            patient_id=" ",
            study_description="for QUILL",
        ),
        instance("private", "odd", manufacturer="Image Labs", tags=private_tags),
        instance("frames", "odd", tags=groups, **ENHANCED_CT),
        _enhanced_ct_instance("modulated", "100", 50, None, "x", -1, 250.5),
        _enhanced_ct_instance("steady", None, 80, 80, 0, manufacturer="Toshiba"),
        _enhanced_ct_instance("one frame", None, 80, None),
        _enhanced_ct_instance("scout", 1, 2, 3, image_type=["SCOUT"]),
        *[
            instance(
                "twin",
                "twins",
                modality="CT",
                image_type=[None, "B"],
                slice_thickness="5",
            )
        ]
        * 2,
        instance(
            "twin", "twins", modality="MR", image_type=["A"], slice_thickness="5.000"
        ),
        instance(
            "hot",
            "hot",
            modality="CT",
            image_type=AXIAL,
            body_part_examined="brain",
            ctdi_vol=60.5,
        ),
        dose_report(
            "report",
            content_item("113838", number="99"),
            event,
            _nested_event(40),
            patient_id="p1",
        ),
        dose_report("withdrawn", event, patient_id="p2"),
        instance("withdrawn", day=2, modality="OT"),
        dose_report("tied", event, patient_id="p3"),
        instance("tied", text="~ sorts after any JSON"),
        *(referencing_instance(f"c{n + 1}", f" c{n} ") for n in range(20)),
        referencing_instance("self", "self"),
        *(referencing_instance(f"loop{n}", f"loop{(n + 1) % 3}") for n in range(4)),
    ]


def random_instances(count: int, seed: int) -> list[dict]:
    """Generate instances with frequent ID collisions and tags sampled from edge-case values."""
    rng = random.Random(seed)
    numbers = ["5", "5.000000", " 5 ", 5, "1.5E+1", 61.5, "5mm", "", None]
    sop_classes = [
        DOSE_REPORT["sop_class_uid"],
        f"{ENHANCED_CT['sop_class_uid']} ",
        "1.2",
    ]
    choices = {
        ("00080060", "CS"): ["CT"] * 5
        + ["CT ", "MR", " SR", "SR", "MG", "NM ", "ct", "", None],
        ("00080070", "LO"): ["GE ", "GE ", " philips", "", None],
        ("00080016", "UI"): sop_classes,
        ("00080020", "DA"): ["20241231", " 2025-01-03", "202501", None],
        ("00080032", "TM"): ["10:00:00", " 100130.5 ", "1001", ""],
        ("00100020", "LO"): ["p1", " p1 ", "P1", " ", None],
        ("00101010", "AS"): ["050Y", " 7 D", "old"],
        ("00180015", "CS"): [" abd pel", "chest ", "Head", "", None],
        ("00181030", "LO"): [" a mpr", "MPR ", "P1 survey", ""],
        ("00190010", "LO"): ["GEMS_ACQU_01", "GEMS_ACQU_01 ", "", None],
        ("00190011", "LO"): ["GEMS_ACQU_01", None],
        **{
            (tag_id, "DS"): numbers
            for tag_id in ("00180050", "00189345", "00181041", "00180010")
        },
        **{
            (tag_id, "DS"): numbers
            for tag_id in ("00400316", "00181074", "0019100A", "0019110A")
        },
    }

    def generate_content_items(depth: int) -> list[dict]:
        codes = ["113820", " 113820", "113830", "113838", "113733", "113819"]
        return [
            content_item(
                rng.choice(codes),
                *generate_content_items(depth + 1),
                number=rng.choice(numbers),
                meaning=rng.choice(["head ", "", None]),
                scheme=rng.choice(["DCM", "DCM", "DCM ", "dcm"]),
            )
            for _ in range(rng.randrange(4 - depth))
        ]

    def generate_instance() -> dict:
        sop, series, study = (
            f"r{rng.randrange(n)}" for n in (count // 2, count // 8, 2)
        )
        tags = {
            tag_id: tag(rng.choice(values), vr=vr)
            for (tag_id, vr), values in choices.items()
        }
        tags["00080008"] = tag(
            *rng.choice([AXIAL, AXIAL, [], [None], ["SCOUT"], ["", "", "scout"]])
        )
        tags["00081140"] = sequence(
            {"00081155": tag(f"r{rng.randrange(count * 2 // 3)} ")}
        )
        tags["0040A730"] = sequence(*generate_content_items(0))
        for group in ("52009229", "52009230"):
            tags[group] = sequence(
                *(_frame(rng.choice(numbers)) for _ in range(rng.randrange(3)))
            )
        sampled_tags = {
            rng.choice([k] * 9 + [k.lower()]): v
            for k, v in tags.items()
            if rng.random() < 0.9
        }
        payload_uids = (
            rng.choice([uid] * 12 + [f"{uid} ", "r1", None])
            for uid in (sop, series, study)
        )
        return instance(
            sop,
            series,
            study,
            day=rng.choice([1, 2, 3]),
            text=payload(*payload_uids, tags=sampled_tags),
        )

    return [generate_instance() for _ in range(count)]


def edge_case_lines() -> list[dict]:
    texts = [
        row["dicom_payload"]
        for row in [*edge_case_instances(), *random_instances(200, seed=2)]
    ]
    return [
        *(line(text, "odd one+%20.jsonl") for text in texts),
        line(payload("twin", "twins", protocol_name="too old"), day=1),
        line(payload(sop=None)),
        line(payload("", " s1", "t1 ")),
        line(payload("upper"), "B.JSONL"),
        *(
            line(payload(name), name)
            for name in ("_b.jsonl", ".c.jsonl", ".jsonl", "10:00 %3A.jsonl")
        ),
    ]


def edge_case_series() -> list[dict]:
    """Generate series rows with columns sampled from edge-case values."""
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -1.0,
        0.425,
        0.8,
        1.0,
        14.0,
        120.0,
        5000.0,
    ]
    dates = [
        None,
        *map(
            dt.date.fromisoformat,
            ["1900-01-01", "2023-12-31", "2024-03-10", "2024-12-31"],
        ),
    ]
    choices = {
        "modality": ["CT", "CT", "CT", "MR", "DX", "ct", "", None],
        "manufacturer": [
            None,
            "",
            "ge philips",
            "Toshiba",
            "SIEMENS",
            "a\\b",
            "it's ${x}",
        ],
        "station_name": [None, "", "CT1"],
        "institution_name": [None, "unknown", "Site"],
        "utc_offset": [None, "+1400", "-0330", "+1500", "0100", "+0160"],
        "acquisition_time": [
            None,
            "023000",
            "02:30:00.5",
            "025959",
            "235959",
            "000000",
            "1430",
            "246000",
        ],
        "body_part_examined": [
            None,
            "",
            " chest ",
            "SCAPULA",
            "abd/pel",
            "ABD",
            "cranium",
            "Lumbar Neck",
        ],
        "protocol_name": [None, "", " thorax standard ", "a 3D render", "50\\%"],
        "patient_age": [
            None,
            "",
            " 060 Y ",
            "070",
            "045y",
            "090D",
            "024M",
            "9999999Y",
            "99999999999",
        ],
        "contrast_bolus_agent": [None, "", "x"],
        "image_type": [
            None,
            [],
            [None],
            ["SCOUT"],
            ["a", "b", "mpr"],
            ["DERIVED"],
            AXIAL,
            AXIAL,
            AXIAL,
        ],
        "instance_count": [None, 0, 5, 6],
        "study_date": dates,
        "series_date": dates,
        "acquisition_date": dates,
        **dict.fromkeys(["slice_thickness", "kvp", "ctdi_vol"], numbers),
        **dict.fromkeys(["repetition_time", "echo_time", "flip_angle"], numbers),
    }
    random_choice = random.Random(1).choice
    return [
        series_row(
            f"odd{n}",
            f"odd{n // 3}",
            **{name: random_choice(values) for name, values in choices.items()},
        )
        for n in range(900)
    ]


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def edge_case_config_tables() -> dict[str, list[dict]]:
    return {
        "series_type_rules": _rows(
            "rule_id signal_source match_operator match_value series_type priority",
            (101, "image_count_thickness", "lt_and", "5", "scout", 1),
            (102, "image_count_thickness", "lt_and", "1.5|2", "scout", 1),
            (103, "modality", "in", None, "scout", 1),
            (104, "modality", "in", "CT", None, 1),
            (105, "modality", "in", "CT", "scout", None),
            (106, None, None, "CT", "scout", 1),
            (107, "modality", "in", "ct,", "it's ${odd}", 0),
            (108, "series_description", "like", "50\\%", "derived", 10),
        ),
        "series_type_rules_revised": _rows(
            "rule_id signal_source match_operator match_value series_type priority",
            (101, "modality", "in", "ct,", "other", 0),
            (102, "modality", "in", "MG", None, 0),
        ),
        "dose_reference_levels": _rows(
            "level_id region age_band min_age_days max_age_days drl_mgy",
            (101, None, "no region", None, None, 0.1),
            (102, "CHEST", "not a number", None, None, math.nan),
            (103, "", None, None, 720, 0.8),
            (104, "", "same limit", 90, None, 0.8),
        ),
        "manufacturer_config": _rows(
            "manufacturer_pattern manufacturer_group modality parameter_name slice_category_thin",
            (None, "NONE", "CT", "slice_thickness", 1.0),
            ("%toshiba%%", None, "CT", "slice_thickness", math.nan),
            ("A\\_", "SLASH", None, "slice_thickness", 1.0),
            ("it's ${x}", "QUOTE", "CT", "slice_thickness", None),
            ("", "EMPTY", "MR", None, 1.0),
        ),
        "protocol_bands": _rows(
            "protocol_name modality parameter_name target_value allowed_deviation",
            (None, "CT", "kvp", 1.0, 1.0),
            ("", "CT", "kvp", 1.0, 0.2),
            (" ", "CT", "kvp", 1.0, 0.2),
            ("", "CT", "echo_time", math.nan, 1.0),
            ("", "CT", "ctdi_vol", 1.0, 1.0),
        ),
        "tag_attributes": _rows(
            "tag_text keyword attribute_name",
            (None, "Nowhere", "Nowhere"),
            ("(0020,0011)", "AFirst", None),
            ("(0020,0011)", "AFirst", "Named"),
            ("(0020,0012)", "AFirst", None),
            ("(0020,0013)", None, "No keyword"),
        ),
        "table_columns": _rows(
            "full_table_name field_name field_type field_comment",
            ("odd", "StudyUID", "string", "derived: nothing cited"),
            ("odd", "studyuid", "string", "computed: (0018,0050)"),
            ("odd", "Payload", "string", "12345\t,  abcdef"),
            ("odd", "zebra", "variant", "0018,,0050"),
            ("odd", "METADATA", "variant", None),
            ("odd", "A_first", "int", ""),
        ),
    }


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    """Copy the imaging tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    edge_cases_by_table = {
        "raw_instances": [*edge_case_instances(), *random_instances(600, seed=1)],
        "landing_lines": edge_case_lines(),
        "archive_series": edge_case_series(),
        **edge_case_config_tables(),
    }
    for name, rows in edge_cases_by_table.items():
        parts = [pq.read_table(f"{source_dir}/{name}.parquet"), arrow_table(name, rows)]
        pq.write_table(
            pa.concat_tables(parts), target_dir / f"{name}.parquet", row_group_size=300
        )
