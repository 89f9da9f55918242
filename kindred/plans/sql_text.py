"""SQL statements, over the input tables registered as views, that state what some jobs return.

``corpus_weights.sql`` holds the shared common table expressions (corpus,
tokens, lemmas, term counts, vocabulary, weights, pairs, top k); each other
file is a final SELECT over them or over the raw tables.  They serve as
independent checks of the DataFrame jobs on small data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

# Final statements that read the shared expressions of corpus_weights.sql.
OVER_WEIGHTS = {
    "recommend": "recommendations",
    "write_recommendations": "recommendations",
    
    
    
    "score_new_posts": "new_post_recommendations",
}
# Final statements over the same expressions with each post's metadata row number as its id.
OVER_WEIGHTS_GIVEN_IDS = {"recommend_with_given_ids": "recommendations"}
DENSE_IDS = "(row_number() OVER (ORDER BY m.row_no) - 1)::BIGINT AS post_id"
GIVEN_IDS = "m.row_no AS post_id"
# Statements that stand alone.
STANDALONE = {
    
    "fetch_outcomes": "fetch_outcomes", "successful_fetches": "successful_fetches",
    "read_pages": "read_pages",
    
    "digest_fetch_log": "digest_fetch_log", "retry_schedule": "retry_schedule",
    "host_fetch_summary": "host_fetch_summary",
    
}


def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statement(job: str) -> str:
    """The complete SQL statement for ``job``."""
    if job in OVER_WEIGHTS:
        return read_sql("corpus_weights") + "\n" + read_sql(OVER_WEIGHTS[job])
    if job in OVER_WEIGHTS_GIVEN_IDS:
        shared = read_sql("corpus_weights")
        if DENSE_IDS not in shared:
            raise ValueError("corpus_weights.sql no longer numbers posts densely")
        return shared.replace(DENSE_IDS, GIVEN_IDS) + "\n" + read_sql(OVER_WEIGHTS_GIVEN_IDS[job])
    return read_sql(STANDALONE[job])


def statements() -> dict[str, str]:
    return {job: statement(job) for job in [*OVER_WEIGHTS, *OVER_WEIGHTS_GIVEN_IDS, *STANDALONE]}
