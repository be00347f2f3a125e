"""Tests for record linkage between 1914 owners and their 1895 name variants. All people are fictional."""

import random

from padron.linkage.queries import census_record_linkage
from padron.rolls.families import Rolls
from padron.rolls.kinship import resolve_ditto_names, resolve_ditto_words
from padron.session import CHECKPOINT_DIR_KEY
from tests.support import assert_same_rows, make_df, lines, write_tables

ROLL_NAMES = (
    "Jose Antonio Luro",
    "Jose Maria Luro",
    "E. Zubiaurre",
    "Pedro Etcheverry",
    "Tomas Iraola",
    "Ramiro id.",
    "Maria Gomez de Sosa",
    "Juana Arce de Lezica",
    "Anchorena",
    "Carlos Alberto Pueyrredon",
    "Luis Felipe Unzue",
)

# Maps each owner's (first name, last name) to the expected (roll name, agreement type), or None if unmatched.
EXPECTED_OWNER_MATCHES = {
    ("José María", "Luro"): ("Jose Maria Luro", "exact"),
    ("Eusebio", "Zubiaurre"): ("E. Zubiaurre", "initial"),
    ("Pedro", "Etcheberry"): ("Pedro Etcheverry", "respelled"),
    ("Ramiro", "Iraola"): ("Ramiro id.", "exact"),
    ("Maria", "Gomez"): ("Maria Gomez de Sosa", "partial"),
    ("Juana", "Lezica"): ("Juana Arce de Lezica", "partial"),
    ("Nicolas", "Anchorena"): ("Anchorena", "partial"),
    ("Carlos A.", "Pueyrredón"): ("Carlos Alberto Pueyrredon", "initial"),
    ("Luis Miguel", "Unzue"): None,
}


def test_name_variants_link_to_expected_roll_lines(as_if_huge, tmp_path):
    write_tables(
        tmp_path,
        roll_lines=lines("Azul", "name age", *((name, "30") for name in ROLL_NAMES)),
        farm_returns=[],
        parcels=lines(
            "f",
            "first_name last_name district",
            *((*name, "AZUL") for name in EXPECTED_OWNER_MATCHES),
        ),
    )
    links = census_record_linkage(as_if_huge(task_rows=5), tmp_path).collect()
    assert {
        (link.first_name, link.last_name): (link.name, link.agreement) for link in links
    } == {owner: match for owner, match in EXPECTED_OWNER_MATCHES.items() if match}
    assert not any(link.moved for link in links)


def test_ditto_resolution_gives_same_result_without_full_sort(as_if_huge):
    rng = random.Random(1)
    names = [
        "Ana id.",
        "idem",
        "Luis Id",
        "Ana Paz de Sosa",
        "Tomás Iraola",
        "Anchorena",
        "",
        None,
    ]
    rows = [
        {"source": source, "row_pos": row_pos, "name": rng.choice(names)}
        for source in ("Azul", "Tandil")
        for row_pos in rng.sample(range(90), 60)
    ]
    rolls = Rolls.of(make_df(as_if_huge(task_rows=10), "roll_lines", rows))
    assert_same_rows(
        resolve_ditto_words(rolls),
        resolve_ditto_names(rolls).select("source", "row_pos", "words"),
    )


def test_checkpoint_size_stays_close_to_input_size(spark, tmp_path):
    def get_parquet_size(folder):
        return sum(path.stat().st_size for path in folder.rglob("*.parquet"))

    rng = random.Random(2)
    words = [
        "".join(rng.choices("abcdefghilmnoprstuz", k=9)).title() for _ in range(300)
    ]
    people = [rng.sample(words, 3) for _ in range(20_000)]
    input_dir = write_tables(
        tmp_path / "tables",
        roll_lines=lines(
            "Azul", "name age", *((" ".join(name), "30") for name in people)
        ),
        farm_returns=[],
        parcels=lines(
            "f",
            "first_name last_name district",
            *((name[0], name[2], "Azul") for name in people[:2000]),
        ),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path / "scratch"))
    assert census_record_linkage(session, input_dir).count() == len(
        {(name[0], name[2]) for name in people[:2000]}
    )
    assert (
        0 < get_parquet_size(tmp_path / "scratch") < 1.8 * get_parquet_size(input_dir)
    )
