"""Sampling jobs over the odd tables, checked against brute-force counts."""

import collections

from shelfwise.plans import sampling
from shelfwise.plans.reference_sql import CATALOG_CTE, LOGGED_CTE
from tests.conftest import duck

SEEN_SQL = f"WITH {CATALOG_CTE}, {LOGGED_CTE} SELECT DISTINCT user_id, book_id FROM logged"
CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT book_id, isbn, title, author, url FROM catalog"


def test_books_to_rate_have_exact_sizes_and_details(spark, odd):
    con = duck(odd)
    unrated = dict(con.execute(sampling.UNRATED_COUNTS_SQL).fetchall())
    seen = set(con.execute(SEEN_SQL).fetchall())
    catalog = {r[0]: r for r in con.execute(CATALOG_SQL).fetchall()}
    picked = collections.defaultdict(list)
    for r in sampling.sample_books_to_rate(spark, odd).collect():
        picked[r.user_id].append(r.book_id)
        assert (r.book_id, r.isbn, r.title, r.author, r.url) == catalog[r.book_id]
        assert (r.user_id, r.book_id) not in seen
    for user_id, count in unrated.items():
        assert len(picked[user_id]) == len(set(picked[user_id])) == min(10, count)
