"""Test the predefined queries and the pipeline on snapshot tables and on a corpus with injected test cases."""

import shutil
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import create_documents_df, create_edge_case_documents
from tests.support import (
    assert_matches_sql,
    capture_executed_plans,
    collect_sorted_rows,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.simhash import compute_simhash
from tillhouse.llm.urls import classify_urls

FIRST_INJECTED_ID = 1_000_000


def extend(folder, name, rows):
    table = pq.read_table(folder / f"{name}.parquet")
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
        folder / f"{name}.parquet",
    )


@pytest.fixture(scope="module")
def planted(spark, snapshots, tmp_path_factory):
    """Return a corpus directory with injected synthetic documents, and their ids keyed by case name."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "labels", "benchmark"):
        shutil.copyfile(
            f"{snapshots['sf0.01']}/{name}.parquet", folder / f"{name}.parquet"
        )
    source_tables = {
        name: queries.read_corpus_table(spark, snapshots["sf0.1"], name)
        for name in ("documents", "labels")
    }
    clean_df = source_tables["documents"].join(
        source_tables["labels"].where("quality = 1 AND toxic = 0"),
        "doc_id",
        "left_semi",
    )
    source_texts = [
        text
        for _, text in collect_sorted_rows(
            clean_df.where("n_chars BETWEEN 2000 AND 3000"), "doc_id", "text"
        )[-5:]
    ]
    clean_text, junk_base, exact_dup_base, near_dup_base, leak_base = (
        " ".join(reversed(text.split(" "))) for text in source_texts
    )
    texts = {
        "clean": clean_text,
        "junk": junk_base.replace(" ", " | "),
        "copied": exact_dup_base,
        "copy": exact_dup_base.replace("T", "t"),
        "nearly copied": near_dup_base,
        "near copy": near_dup_base.replace("\n", " \n"),
        "leak": f"{leak_base} {pq.read_table(folder / 'benchmark.parquet')['text'][0]}",
        "secret": f"é token={'a' * 24} passwd%3Dmade-up",
        "null": None,
    }
    ids = {name: FIRST_INJECTED_ID + offset for offset, name in enumerate(texts)}
    extend(
        folder,
        "documents",
        [{"doc_id": ids[name], "text": text} for name, text in texts.items()],
    )
    duplicate_pages = enumerate(["é", None, "é", ""], FIRST_INJECTED_ID)
    extend(
        folder,
        "pages",
        [{"page_id": page_id, "html": html} for page_id, html in duplicate_pages],
    )
    return str(folder), ids


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS, "documents"),
        (queries.archived_pages, sql.ARCHIVED_PAGES, "pages"),
    ],
    ids=["exact duplicates", "archives"],
)
def test_query_matches_reference_sql(spark, planted, query, statement, table):
    assert_matches_sql(query(spark, planted[0]), planted[0], statement, tables=[table])


def test_checksums_and_fingerprints_match_source_texts(spark, planted):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, planted[0]), "doc_id", "text"
    )
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    shards = collect_sorted_rows(
        queries.byte_balanced_shards(spark, planted[0]),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
    )
    assert [row[:3] for row in shards] == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert {row[3] for row in shards} == set(range(16))
    fingerprints = collect_sorted_rows(
        queries.near_duplicate_groups(spark, planted[0]), "doc_id", "fingerprint"
    )
    assert fingerprints == [
        (doc_id, f"{compute_simhash(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]


def test_reports_plaintext_and_decoded_secrets(spark, planted):
    folder, ids = planted
    findings = {
        doc_id: row
        for doc_id, *row in collect_sorted_rows(queries.secret_findings(spark, folder))
    }
    plain_spans = "assign:2:32,hex:8:32"
    assert findings[ids["secret"]] == [
        1,
        0,
        1,
        sha256(plain_spans.encode()).hexdigest(),
        f"{plain_spans},decoded_assign:33:49",
    ]
    assert findings[ids["null"]] == [0, 0, 0, sha256(b"").hexdigest(), ""]


def test_secret_assignment_span_covers_full_match(spark, tmp_path):
    # These are fake credentials for testing.
    text = f"\N{GRINNING FACE} API_Key' : 'AKIA{'X' * 16}' token=short passwd=made-up"
    create_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:34,access:14:34,assign:48:62"
    expected = [(1, 2, 1, 0, sha256(spans.encode()).hexdigest(), spans)]
    assert (
        collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == expected
    )


def test_benchmark_leaks_match_substring_search(spark, planted):
    folder, _ = planted
    items = collect_sorted_rows(queries.read_corpus_table(spark, folder, "benchmark"))
    texts = collect_sorted_rows(
        queries.read_corpus_table(spark, folder), "doc_id", "text"
    )
    expected = [
        (doc_id, [item_id for item_id, item in items if item in (text or "")])
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, folder), "doc_id", "item_ids"
        )
        == expected
    )


def test_every_benchmark_13_gram_is_flagged_as_leak(spark, snapshots):
    items = collect_sorted_rows(
        queries.read_corpus_table(spark, snapshots["sf0.1"], "benchmark")
    )
    item_words = [(item_id, text.split()) for item_id, text in items]
    excerpts = [
        (item_id, " ".join(words[start : start + 13]))
        for item_id, words in item_words
        for start in range(len(words) - 12)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, excerpts),
        queries.read_benchmark_items(spark, snapshots["sf0.1"]),
    )
    assert (
        leaks_df.where("array_contains(leaks.item_id, doc_id)").count()
        == len(excerpts)
        > 1000
    )


def test_sharding_license_and_url_scans_avoid_udfs_and_cartesian_joins(spark, planted):
    docs, pages = (
        queries.read_corpus_table(spark, planted[0], name)
        for name in ("documents", "pages")
    )
    with capture_executed_plans(spark) as plans:
        queries.byte_balanced_shards(spark, planted[0]).collect()
        scan_licenses(docs.withColumnRenamed("source", "path")).collect()
        classify_urls(pages, pages.limit(20)).collect()
    assert len(plans) > 10
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "UDF", "Cartesian")
        if node in "".join(plans)
    ]


def test_each_stage_drops_expected_documents_and_remainder_is_packed(spark, planted):
    folder, ids = planted
    docs = queries.read_corpus_table(spark, folder).where(
        f"doc_id BETWEEN {FIRST_INJECTED_ID} AND {ids['leak']}"
    )
    remaining_ids = set(range(FIRST_INJECTED_ID, ids["leak"] + 1))
    for (_, stage), dropped_case in zip(
        corpus_pipeline.PIPELINE_STAGES, ["junk", "copied", "near copy", "leak"]
    ):
        docs = stage(spark, docs, folder)
        remaining_ids.remove(ids[dropped_case])
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, folder), "doc_id"
        )
    }
    assert {
        doc_id for doc_id in packed_ids if FIRST_INJECTED_ID <= doc_id <= ids["leak"]
    } == remaining_ids
    assert packed_ids <= {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            queries.quality_grades(spark, folder).where("kept"), "doc_id"
        )
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.PIPELINE_STAGES,
    ids=dict(corpus_pipeline.PIPELINE_STAGES),
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, planted, name, stage):
    docs = create_edge_case_documents(spark)
    result_df = stage(spark, docs, planted[0])
    result_rows = collect_sorted_rows(result_df)
    assert result_rows
    if name != "packing":
        assert result_df.columns == docs.columns
        assert set(result_rows) <= set(collect_sorted_rows(docs))
    assert stage(spark, create_documents_df(spark, []), planted[0]).count() == 0
