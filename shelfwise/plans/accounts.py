"""Account jobs: registration, name checks and lookups, and login checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import accounts as acc
from shelfwise.plans import inputs
from shelfwise.streaming.registration import register_batch

# Reference SQL pieces: the database's text comparison, and JSON body fields.
_KEY = "rtrim(lower({0}), ' ')"
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

REGISTER_USERS_SQL = f"""
WITH req AS (
    SELECT request_id, {_TRIM.format('user_name')} AS user_name FROM signup_requests
),
valid AS (
    SELECT request_id, user_name, {_KEY.format('user_name')} AS k FROM req
    WHERE user_name IS NOT NULL AND length(user_name) BETWEEN 1 AND 50
),
taken AS (SELECT DISTINCT {_KEY.format('user_name')} AS k FROM accounts WHERE user_name IS NOT NULL),
accepted AS (
    SELECT min(request_id) AS request_id FROM valid WHERE k NOT IN (SELECT k FROM taken) GROUP BY k
),
numbered AS (
    SELECT request_id, row_number() OVER (ORDER BY request_id)
           + greatest(coalesce((SELECT max(user_id) FROM accounts), 278858), 278858) AS user_id
    FROM accepted
)
SELECT r.request_id, r.user_name, n.user_id IS NOT NULL AS accepted, CAST(n.user_id AS INTEGER) AS user_id
FROM req r LEFT JOIN numbered n USING (request_id)
"""

USER_EXISTS_SQL = f"""
WITH taken AS (SELECT DISTINCT {_KEY.format('user_name')} AS k FROM accounts WHERE user_name IS NOT NULL)
SELECT request_id,
       CASE WHEN user_name IS NULL THEN NULL
            ELSE {_KEY.format('user_name')} IN (SELECT k FROM taken) END AS taken
FROM signup_requests
"""

USERS_BY_NAME_SQL = f"""
WITH names AS (SELECT DISTINCT user_name FROM score_submissions WHERE user_name IS NOT NULL)
SELECT n.user_name, CAST(a.user_id AS INTEGER) AS user_id
FROM names n JOIN accounts a ON {_KEY.format('a.user_name')} = {_KEY.format('n.user_name')}
"""

LIST_USERS_SQL = "SELECT CAST(user_id AS INTEGER) AS user_id, user_name FROM accounts"

PARSED_LOGINS_CTE = """
parsed AS (
    SELECT attempt_id,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                     AND json_type(payload, '$.userName') = 'VARCHAR'
                THEN json_extract_string(payload, '$.userName') END AS user_name,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                     AND json_type(payload, '$.password') = 'VARCHAR'
                THEN json_extract_string(payload, '$.password') END AS password
    FROM login_attempts
)"""

PARSE_LOGIN_PAYLOADS_SQL = f"WITH {PARSED_LOGINS_CTE} SELECT attempt_id, user_name, password FROM parsed"

LOGIN_CHECK_SQL = f"""
WITH {PARSED_LOGINS_CTE},
scored AS (
    SELECT p.attempt_id, p.user_name, p.password,
           count(a.user_id) AS matches,
           min(CASE WHEN a.credential = p.password THEN a.user_id END) AS uid
    FROM parsed p LEFT JOIN accounts a
      ON a.user_name IS NOT NULL AND {_KEY.format('a.user_name')} = {_KEY.format('p.user_name')}
    GROUP BY p.attempt_id, p.user_name, p.password
)
SELECT attempt_id,
       CAST(CASE WHEN user_name IS NULL OR password IS NULL THEN NULL
                 WHEN matches = 0 THEN -1 WHEN uid IS NULL THEN -2 ELSE uid END AS INTEGER) AS result
FROM scored
"""

MATCH_CREDENTIALS_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT DISTINCT p.attempt_id, CAST(a.user_id AS INTEGER) AS user_id
FROM parsed p JOIN accounts a
  ON {_KEY.format('a.user_name')} = {_KEY.format('p.user_name')} AND a.credential = p.password
"""


def register_users(spark: SparkSession, base: str, batch_id: int = 0) -> DataFrame:
    """Decide every sign-up request and add the accepted users to the accounts. Returns the
    outcomes. The requests are one batch; a rerun replaces what it added."""
    return register_batch(inputs.signup_requests(spark, base), inputs.accounts(spark, base, appended=False),
                          inputs.appended_dir(spark, base), batch_id)


def user_exists(spark: SparkSession, base: str) -> DataFrame:
    """Whether each requested name is already used by an account."""
    return acc.user_exists(inputs.signup_requests(spark, base), inputs.accounts(spark, base))


def users_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Accounts matching the user names that clients sent with score submissions."""
    return acc.users_by_name(inputs.score_submissions(spark, base), inputs.accounts(spark, base))


def list_users(spark: SparkSession, base: str) -> DataFrame:
    """All accounts, credentials left out."""
    return acc.list_users(inputs.accounts(spark, base))


def parse_login_payloads(spark: SparkSession, base: str) -> DataFrame:
    """User name and password of every login request."""
    return acc.parse_login_payloads(inputs.login_attempts(spark, base))


def login_check(spark: SparkSession, base: str, accounts: DataFrame | None = None) -> DataFrame:
    """-1 unknown name, -2 wrong password, else the signed-in user ID, per attempt.
    ``accounts`` may pass in other accounts than the table's."""
    accounts = inputs.accounts(spark, base) if accounts is None else accounts
    logins = acc.parse_login_payloads(inputs.login_attempts(spark, base))
    return acc.login_check(logins, accounts)


def match_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose name and credential both match a login attempt."""
    logins = acc.parse_login_payloads(inputs.login_attempts(spark, base))
    return acc.match_credentials(logins, inputs.accounts(spark, base))
