"""Test that split and whole-file reads of boundary files match. The files and their corruption are synthetic."""

import json
import random

import pytest

from tests.builders import make_feature_collection, feature, rows
from tests.plans import get_exchange_columns
from zonecast.sources.geojson import (
    district_features,
    read_boundary_files,
    zone_features,
)

EDGE_CASE_FRAGMENTS = [
    "\\",
    '"',
    "{",
    "}",
    "[",
    "]",
    ",",
    "ñ",
    '"features":[',
    "\\\\" * 40,
    "\n",
]


def make_edge_case_geojson(rng: random.Random) -> str:
    def make_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(8)))

    valid_features = (
        feature(
            {
                make_text(): make_text(),
                "Nombre": f"z{make_text()}",
                "name": "x",
                "comuna": i,
            }
        )
        for i in range(9)
    )
    features = [
        rng.choice([valid_feature] * 9 + [None, []]) for valid_feature in valid_features
    ][: rng.randrange(9)]
    extra_members = [
        ("bbox", list(range(60))),
        ("crs", {"features": features[:2]}),
        (',"features', features[:2]),
        (make_text(), 1),
    ]
    members = [("features", features), *rng.sample(extra_members, rng.randrange(5))]
    rng.shuffle(members)
    return json.dumps(
        dict(members), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def session_with_split_size(spark, size: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    return session


@pytest.mark.parametrize(
    "split_bytes, parse", [(61, zone_features), (700, district_features)]
)
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes, parse):
    rng = random.Random(split_bytes)
    documents = [make_edge_case_geojson(rng) for _ in range(30)]
    for text in documents[:] * 2:
        pos = rng.randrange(len(text))
        documents.append(
            text[:pos]
            + rng.choice(["", *EDGE_CASE_FRAGMENTS[:7]])
            + text[pos + rng.choice([0, 1, 1, 10**6]) :]
        )
    feature_json = json.dumps(feature({"name": "a", "comuna": 1}))
    malformed_arrays = (
        f"{feature_json},{feature_json},",
        f",{feature_json},{feature_json}",
        f"{feature_json},{' ' * 900},{feature_json}",
        f"{feature_json} {feature_json},{feature_json}",
    )
    documents += [f'{{"features":[{members}]}}' for members in malformed_arrays]
    documents += [
        f'{{"f\\u0065atures"{" " * 900}:[{feature_json},{feature_json}]}}',
        f'{{"features":[1,2],"features":[{feature_json},{feature_json}]}}',
    ]
    for index, text in enumerate(documents):
        (tmp_path / f"sheet{index}.geojson").write_text(text)

    whole_file_df = parse(read_boundary_files(spark, str(tmp_path)))
    assert rows(
        parse(
            read_boundary_files(
                session_with_split_size(spark, split_bytes), str(tmp_path), 100
            )
        )
    ) == rows(whole_file_df)
    assert {None, "unreadable_file", "no_polygon"} <= {
        problem for (problem,) in rows(whole_file_df, "problem")
    }


def test_single_collection_is_read_in_parallel_without_shuffling_features(
    spark, tmp_path
):
    text = make_feature_collection(
        *(feature({"name": f"zone {feature_no}"}) for feature_no in range(1, 2001))
    )
    (tmp_path / "city.geojson").write_text(text)
    (tmp_path / "cut off.geojson").write_text(text[:-1])
    files = read_boundary_files(
        session_with_split_size(spark, 5000), str(tmp_path), whole_file_bytes=10_000
    )
    assert max(rows(files.selectExpr("length(content)"))) < (5500,)

    zones = zone_features(files)
    assert not get_exchange_columns(zones) & {"content", "features", "geometry"}
    expected = [
        (feature_no, f"ZONE {feature_no}", None) for feature_no in range(1, 2001)
    ]
    assert rows(zones, "feature_no", "unit", "problem") == [
        (None, None, "unreadable_file"),
        *expected,
    ]
    assert zones.selectExpr("spark_partition_id()").distinct().count() > 1
