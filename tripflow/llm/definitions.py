"""Reference implementations in DuckDB SQL, used to validate the results of selected queries."""

from importlib.resources import files


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


BYTES_OUTSIDE_REPEATS = _load_sql("bytes_outside_repeats")
WORDS_NEW_TO_THE_CORPUS = _load_sql("words_new_to_the_corpus")
TEXT_STATISTICS = _load_sql("text_statistics")
