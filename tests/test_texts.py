import random
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from shortlist.catalogue.jobs import vacancy_text_embeddings, vacancy_texts
from tests.awkward import write_tables
from tests.compare import vectors_by_key

# Synthetic malformed and adversarial HTML fragments, mapped to their expected text content.
FRAGMENTS = {
    "": "",
    "<p>one</p><P CLASS=a>two<br/>": "onetwo",
    "a < b > c & d <3 <é": "a < b > c & d <3 <é",
    "<a title=\"1 > 0\" alt='>'>link</a>": "link",
    "<p it's>kept</p>": "kept",
    "a<!-- <p>draft</p> -->b<!-->c<!DOCTYPE html>d<?xml ?>e</ >f": "abcdef",
    "a<SCRIPT type=x>if (1<2) '</p>' </scripts></ScRiPt >b<style>li > b {}</style>c": "abc",
    "<!-- <script> -->shown<scripted>too</scripted>": "showntoo",
    "&lt;b&gt;bold&lt;/b&gt; &amp;amp; &amp;lt;": "<b>bold</b> &amp; &lt;",
    "&laquo;&#1071;&#x1F4BC;&raquo;&nbsp;&mdash;&nosuch; &copy": "«Я💼»\xa0—&nosuch; ©",
    "&<b>lt;</b> &lt;!&gt;": "&lt; <!>",
    "&lt;!&gt; & 1 &2 &#39;&quot;": "<!> & 1 &2 '\"",
    "&am<b>p; <<b>i>": "&amp; <i>",
    "&#"
    + "0" * 5000
    + "65;&#"
    + "9" * 5000
    + ";&#xD800;": "A"
    + "\N{REPLACEMENT CHARACTER}" * 2,
    "text<a href='never closed": "text",
    "text<!-- never closed <p>": "text",
    "text<script>never closed": "text",
    "<a " + "x='>' " * 50_000 + ">end": "end",
    "start" + "<!--" * 50_000: "start",
}


class TextCollector(HTMLParser):
    def __init__(self):
        super().__init__()
        self.parts = []

    def handle_data(self, data: str) -> None:
        if self.cdata_elem is None:
            self.parts.append(data)


def parsed_text(vacancy: dict) -> str:
    parser = TextCollector()
    parser.feed(vacancy["description"] or "")
    parser.close()
    skills = [skill for skill in vacancy["key_skills"] or [] if skill is not None]
    return ". ".join([vacancy["name"], "".join(parser.parts), *skills])[:1024].strip()


def write_catalogue(tmp_path, *vacancies: tuple) -> str:
    """Write input tables from (name, description, skills) vacancy tuples and return the data directory."""
    rows = [
        {
            "vacancy_id": f"v_{index}",
            "name": name,
            "description": description,
            "key_skills": skills,
        }
        for index, (name, description, skills) in enumerate(vacancies)
    ]
    return write_tables({"vacancies": rows}, tmp_path)


def test_vacancy_texts_match_html_parser_output(spark, board_dir, awkward_dir):
    for data_dir in (board_dir, awkward_dir):
        vacancies = pq.read_table(f"{data_dir}/vacancies.parquet").to_pylist()
        expected_texts = {row["vacancy_id"]: parsed_text(row) for row in vacancies}
        assert dict(vacancy_texts(spark, data_dir).collect()) == expected_texts


def test_extracted_text_is_truncated_by_code_points_before_trimming(spark, tmp_path):
    long_description = "<i></i>" * 5000 + "🚀" * 1019 + "\xa0 tail"
    data_dir = write_catalogue(
        tmp_path,
        (" A", long_description, ["x"]),
        ("B", None, [None, "y "]),
        ("C", None, None),
    )
    assert dict(vacancy_texts(spark, data_dir).collect()) == {
        "v_0": "A. " + "🚀" * 1019,
        "v_1": "B. . y",
        "v_2": "C.",
    }
    assert dict(vacancy_texts(spark, data_dir, length=0).collect())["v_0"].endswith(
        "tail. x"
    )


def test_embedding_depends_only_on_extracted_text(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path,
        ("Повар", "<p>суп</p>", []),
        ("Повар", "суп", None),
        ("x", "", []),
        ("🚀", "", []),
    )
    vectors = vectors_by_key(
        vacancy_text_embeddings(spark, data_dir).toArrow(), "vacancy_id", "vector"
    )
    assert {vector.shape for vector in vectors.values()} == {(312,)}
    assert np.array_equal(vectors["v_0"], vectors["v_1"])
    assert [np.linalg.norm(vectors[f"v_{n}"]) for n in range(4)] == pytest.approx(
        [1, 1, 1, 0]
    )


def test_vacancies_with_same_title_have_similar_embeddings(spark, board_dir):
    vectors = vectors_by_key(
        vacancy_text_embeddings(spark, board_dir).toArrow(), "vacancy_id", "vector"
    )
    vectors_by_title = {}
    rng = random.Random(0)
    vacancy_ids = list(vectors)
    for row in pq.read_table(f"{board_dir}/vacancies.parquet").to_pylist():
        vectors_by_title.setdefault(row["name"], []).append(vectors[row["vacancy_id"]])
    pairs = [
        pair for group in vectors_by_title.values() for pair in zip(group, group[1:])
    ]
    assert (
        np.mean(
            [
                anchor @ positive > anchor @ vectors[rng.choice(vacancy_ids)]
                for anchor, positive in pairs
            ]
        )
        > 0.9
    )


def test_embeddings_support_custom_encoder(spark, tmp_path):
    data_dir = write_catalogue(tmp_path, ("abc", "<b>d</b>", None))
    embeddings_df = vacancy_text_embeddings(
        spark, data_dir, load_encoder=lambda: lambda texts: [[len(t), 1] for t in texts]
    )
    assert dict(embeddings_df.collect()) == {"v_0": [6, 1]}
    with pytest.raises(PythonException, match="finite values per text"):
        vacancy_text_embeddings(
            spark, data_dir, load_encoder=lambda: lambda texts: [[float("nan")]]
        )
