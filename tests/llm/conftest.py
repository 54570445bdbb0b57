import numpy as np
import pyarrow.parquet as pq
import pytest

from tasteweave.llm.tables import SCHEMAS
from tests.llm.support import generate_text
from tests.support import make_arrow_table


def _make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build synthetic tables with nulls in every column, empty and long texts, duplicate rows and duplicate ids."""
    shared_line = generate_text(1000, 12)
    benchmark_text = generate_text(1001, 30)
    texts = [
        f"{generate_text(n, 60)}\n{shared_line}\n{generate_text(n + 500, 30)}"
        for n in range(1, 41)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "\n\n",
        "two words",
        generate_text(50, 60_000),
        f"{generate_text(51, 40)} {benchmark_text} {generate_text(52, 9)}",
    ]
    # These credentials are fake test data.
    texts += [
        f"😀 Token: abcdef12 {generate_text(53, 30)}",
        "spam " * 90,
        *[generate_text(54, 200)] * 40,
    ]
    documents = [
        (n, text, "xx", f"source{n % 3}", len(text or ""))
        for n, text in enumerate(texts)
    ]
    documents += [
        documents[0],
        documents[0],
        (3, generate_text(55, 70), None, None, None),
        (None,) * 5,
    ]
    documents += [
        (None, f"{shared_line}\n{generate_text(56, 50)}", "xx", "source0", 0),
        (-7, generate_text(57, 80), None, "rare", 1),
    ]

    urls = [
        "https://A.Example.NET/en/x?y#z",
        "http://example.net/de/",
        "http://x.org/fr/",
        "http://notexample.com/de/",
    ]
    urls += [
        "http://example.com/de/1",
        "http://x.net",
        "http://x.net?a/b",
        "no scheme",
        "",
        None,
        "a://É.net/\r\n b",
    ]
    htmls = [
        "<p>one</p>",
        "<p>twö</p>",
        None,
        "",
        generate_text(58, 30_000),
        "WARC/1.1\r\n\r\n",
    ]
    pages = [(100 - n, urls[n % len(urls)], htmls[n % len(htmls)]) for n in range(70)]
    pages += [
        pages[-1],
        pages[0],
        (None, None, None),
        (None, urls[0], "<p>alone</p>"),
        (100, urls[1], "<p>other</p>"),
    ]
    vectors = [
        *np.random.default_rng(0).normal(0, 0.2, (60, 64)).tolist(),
        *[[0.25] * 64] * 40,
    ]
    vectors += [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *[[0.5] * 63 + [invalid] for invalid in (None, np.nan, np.inf)],
    ]
    return {
        "embeddings": [
            *enumerate(vectors),
            (0, vectors[0]),
            (None, vectors[1]),
            (None, None),
        ],
        "documents": documents,
        "labels": [
            *[(n, 1, 0) for n in range(30)],
            (0, 1, 0),
            (None, 1, 0),
            (31, None, None),
            (48, 0, 0),
        ],
        "benchmark": [
            (1, benchmark_text),
            (1, benchmark_text),
            (2, None),
            (3, ""),
            (None, generate_text(1002, 20)),
        ],
        "pages": pages,
        "conversations": [(1, 0, "user", "made up"), (None,) * 4],
    }


def _write_tables(folder, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("odd-corpus"), _make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("empty-corpus"), dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(
    params=[
        ("spark", "small_dir"),
        ("cramped", "odd_corpus"),
        ("spark", "empty_corpus"),
    ],
    ids=["ordinary", "odd", "empty"],
)
def corpus(request):
    """A (session, data directory) pair: typical tables, edge-case tables on large-data code paths, or empty tables."""
    return tuple(map(request.getfixturevalue, request.param))
