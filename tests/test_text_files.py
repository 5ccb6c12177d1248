"""Loading folders of `::` text files."""

from __future__ import annotations

import datetime as dt
from cinerank.plans import ingest


def test_titles_stay_as_written(spark, tmp_path):
    titles = ['"Quoted, The" (1999)', "  Padded (2001) ", "", "Été, L' (1980)", "a.k.a. ,;\t|", "\\N"]
    text = "MovieID::Title::Genres\n" + "".join(f"{k}::{title}::Drama|Comedy\r\n" for k, title in enumerate(titles, 1)) + "7::No genres"
    (tmp_path / "movies.txt").write_bytes(text.encode())
    got = sorted(tuple(r) for r in ingest.load_movie_texts(spark, str(tmp_path)).collect())
    assert got == [*((k, title, "Drama|Comedy") for k, title in enumerate(titles, 1)), (7, "No genres", None)]


def test_an_empty_folder_gives_no_rows(spark, tmp_path):
    assert ingest.load_rating_texts(spark, str(tmp_path)).count() == 0
