"""Lending library: current loans, reports, data-quality checks and change batches.

The loans table arrives as a write log (one row per insert or update of a loan);
``current_loans`` merges it to one row per loan with the latest write winning, then
derives due date and overdue days at a processing date.  Stored procedures and
triggers of a transactional design become pure batch functions from the current
tables and a batch of changes to the next tables, which are written as new
folders, never over the ones being read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import assign_keys, encrypt_column, latest_per_key
from ..operators.quality import (broken_rules, capitalised, check_domains, check_foreign_keys,
                                 check_unique, required_and_width_rules, rule_violations,
                                 trimmed_length)
from ..session import new_run_dir
from ..sources.storage import create_table_as
from ..sources.snapshot import verify_snapshot, write_snapshot
from ..sources.tables import scan_table

AS_OF = dt.date(2024, 7, 1)
LOAN_DAYS = 30
FINE_PER_DAY = "0.10"

# Declared NOT NULL columns and text widths of the lending tables.
REQUIRED = {
    "members": ["first_name", "last_name", "contact_address", "dob", "user_name", "pwd", "date_joined"],
    "catalogue": ["title", "item_type", "author", "year_of_publication", "date_added", "current_status"],
    "loans": ["member_id", "item_id", "loan_date"],
    "fines": ["loan_id", "amount_owed"],
}
WIDTHS = {
    "members": {"first_name": 50, "last_name": 50, "contact_address": 200, "email_address": 100,
                "telephone_number": 11, "user_name": 10, "pwd": 16},
    "catalogue": {"title": 100, "item_type": 20, "author": 50, "current_status": 20, "isbn": 17},
    "loans": {},
    "fines": {},
}
KEYS = {"members": "member_id", "catalogue": "item_id", "loans": "loan_id", "fines": "fine_id"}
# Allowed catalogue values.
ITEM_TYPES = ["Book", "Journal", "DVD", "Other Media"]
ITEM_STATUSES = ["On Loan", "Overdue", "Available", "Lost/Removed"]


def _date(as_of) -> Column:
    return F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of


# ---- current loans ------------------------------------------------------------------

def local_micros(at: Column) -> Column:
    """Microseconds of a timestamp without time zone; no session time zone takes part."""
    seconds = (F.hour(at) * 3600 + F.minute(at) * 60).cast("bigint")
    return (F.unix_date(at.cast("date")) * F.lit(86_400_000_000) + seconds * F.lit(1_000_000)
            + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint"))


def latest_write_order() -> list[Column]:
    """Latest write first: greatest written_at, then a set return date, the later return,
    then the smallest member, item and loan date."""
    return [F.col("written_at"), F.col("return_date").isNotNull(), F.col("return_date"),
            -F.col("member_id"), -F.col("item_id"), -F.unix_date(F.col("loan_date"))]


def loan_due_date(loans: DataFrame, days: int = LOAN_DAYS) -> DataFrame:
    return loans.withColumn("due_date", F.date_add(F.col("loan_date"), days))


def overdue_days(loans: DataFrame, as_of=AS_OF) -> DataFrame:
    """Days past due at return, or at ``as_of`` while out; 0 when not late."""
    late = F.datediff(F.coalesce(F.col("return_date"), _date(as_of)), F.col("due_date"))
    return loans.withColumn("overdue_days", F.greatest(F.lit(0), late).cast("int"))


def current_loans(log: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per loan from its latest write, with due date and overdue days."""
    writes = log.select("loan_id", "member_id", "item_id", "loan_date", "return_date", "written_at")
    latest = latest_per_key(writes, ["loan_id"], latest_write_order()).drop("written_at")
    return overdue_days(loan_due_date(latest), as_of)


def released_loans(log: DataFrame) -> DataFrame:
    """Loans with a set return date in a write other than their earliest (distinct writes)."""
    writes = log.select("loan_id", "member_id", "item_id", "loan_date", "return_date", "written_at").distinct()
    earliest_order = [-local_micros(F.col("written_at")),
                      F.col("return_date").isNull(), -F.unix_date(F.coalesce(F.col("return_date"),
                                                                                F.lit("1900-01-01").cast("date"))),
                      -F.col("member_id"), -F.col("item_id"), -F.unix_date(F.col("loan_date"))]
    earliest = latest_per_key(writes, ["loan_id"], earliest_order)
    later = writes.join(earliest, writes.columns, "left_anti")
    return later.filter(F.col("return_date").isNotNull()).select("loan_id").distinct()


def distinct_members(members: DataFrame) -> DataFrame:
    return members.distinct()


# ---- reports -----------------------------------------------------------------------

def search_catalogue(catalogue: DataFrame, term: str) -> DataFrame:
    """Items whose title fits '%term%' ignoring case; '%' and '_' stay wildcards, and
    every other character (brackets, backslash) is literal.  Newest first."""
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    hits = catalogue.filter(F.lower(F.col("title")).like(pattern.lower()))
    return hits.orderBy(F.col("year_of_publication").desc_nulls_last(), F.col("item_id"))


def member_by_id(members: DataFrame, member_id: int) -> DataFrame:
    return members.filter(F.col("member_id") == member_id).distinct()


def near_due_loans(current: DataFrame, catalogue: DataFrame, as_of=AS_OF, days: int = 5) -> DataFrame:
    """Open loans due within ``days`` of ``as_of``, overdue ones included, with titles."""
    due = current.filter(F.col("return_date").isNull()
                         & (F.col("due_date") <= F.date_add(_date(as_of), days)))
    return due.join(catalogue.select("item_id", "title"), "item_id").select("loan_id", "title", "due_date")


def loan_history(current: DataFrame, members: DataFrame, catalogue: DataFrame, fines: DataFrame) -> DataFrame:
    """Every loan with borrower, title, dates and each fine on file (or NULL)."""
    people = distinct_members(members).select(
        "member_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("borrower_name"))
    rows = (current.join(people, "member_id").join(catalogue.select("item_id", "title"), "item_id")
            .join(fines.select("loan_id", "fine_id", "amount_owed"), "loan_id", "left"))
    return rows.select("loan_id", "borrower_name", "title", "loan_date", "due_date", "fine_id", "amount_owed")


def item_loan_status(current: DataFrame, catalogue: DataFrame, item_id: int) -> DataFrame:
    loans = current.filter(F.col("item_id") == item_id)
    item = catalogue.filter(F.col("item_id") == item_id).select("item_id", "current_status")
    return loans.join(item, "item_id").select("loan_id", "item_id", "loan_date", "return_date",
                                              "current_status")


def overdue_members(current: DataFrame, members: DataFrame) -> DataFrame:
    people = distinct_members(members).select(
        "member_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"))
    late = current.filter(F.col("overdue_days") > 0)
    return late.join(people, "member_id").select("loan_id", "member_id", "full_name", "overdue_days")


def loans_on_date(current: DataFrame) -> DataFrame:
    return current.groupBy("loan_date").agg(F.count(F.lit(1)).alias("total_loans"))


def membership_trend(members: DataFrame) -> DataFrame:
    """Members joined per join year and how many of them have left (under the join year)."""
    m = distinct_members(members)
    return (m.groupBy(F.date_format("date_joined", "yyyy").alias("time_period"))
            .agg(F.count(F.lit(1)).alias("members_joined"), F.count("date_left").alias("members_left")))


# ---- data-quality checks ---------------------------------------------------------------

def member_rules() -> dict[str, Column]:
    """Required, width and format rules of a member row."""
    rules = required_and_width_rules(REQUIRED["members"], WIDTHS["members"])
    rules.update(member_format_rules())
    return rules


def member_format_rules() -> dict[str, Column]:
    return {
        "format:first_name": capitalised(F.col("first_name")),
        "format:last_name": capitalised(F.col("last_name")),
        "format:email_address": F.rtrim(F.col("email_address")).like("_%@_%._%"),
        "format:user_name": (trimmed_length(F.col("user_name")) >= 4)
        & (F.rtrim(F.col("user_name")) == F.lower(F.rtrim(F.col("user_name")))),
        "format:pwd": trimmed_length(F.col("pwd")) >= 8,
    }


def catalogue_format_rules() -> dict[str, Column]:
    y = F.col("year_of_publication")
    return {"format:year_of_publication": (F.month(y) == 1) & (F.dayofmonth(y) == 1)}


def required_and_width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [rule_violations(tables[t], t, KEYS[t], required_and_width_rules(REQUIRED[t], WIDTHS[t]))
             for t in ("members", "catalogue", "loans", "fines")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def format_violations(members: DataFrame, catalogue: DataFrame) -> DataFrame:
    return (rule_violations(members, "members", "member_id", member_format_rules())
            .unionByName(rule_violations(catalogue, "catalogue", "item_id", catalogue_format_rules())))


def user_name_key(col: Column) -> Column:
    return F.lower(F.rtrim(col))


def unique_violations(members: DataFrame, catalogue: DataFrame, fines: DataFrame) -> DataFrame:
    return (check_unique(members, "members", "member_id")
            .unionByName(check_unique(members, "members", "user_name", user_name_key))
            .unionByName(check_unique(catalogue, "catalogue", "item_id"))
            .unionByName(check_unique(fines, "fines", "fine_id")))


def foreign_key_orphans(loans: DataFrame, members: DataFrame, catalogue: DataFrame,
                        fines: DataFrame) -> DataFrame:
    return (check_foreign_keys(loans, "loans", "member_id", members, "member_id")
            .unionByName(check_foreign_keys(loans, "loans", "item_id", catalogue, "item_id"))
            .unionByName(check_foreign_keys(fines, "fines", "loan_id", loans, "loan_id")))


def domain_violations(catalogue: DataFrame) -> DataFrame:
    return check_domains(catalogue, "item_id", {"item_type": ITEM_TYPES, "current_status": ITEM_STATUSES})


# ---- change batches -----------------------------------------------------------------

def is_lost(col: Column) -> Column:
    return F.lower(F.rtrim(col)) == "lost/removed"


def log_lost_items(changed_items: DataFrame, as_of=AS_OF, start_after: int = 0) -> DataFrame:
    """Log entries (lost_removed_id, item_id, date) for items set to Lost/Removed."""
    lost = changed_items.filter(is_lost(F.col("current_status"))).select("item_id")
    keyed = assign_keys(lost, "item_id", start_after, "lost_removed_id")
    return keyed.select("lost_removed_id", "item_id", _date(as_of).alias("date_lost_removed"))


def apply_status_updates(catalogue: DataFrame, updates: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """Set the status of catalogue items from (item_id, new_status) and log the lost ones.

    The log starts with the items already lost.  Every item that the batch sets to
    Lost/Removed gets a new entry after them.  Returns the next 'catalogue', the whole
    'log', and 'result' with the new entry beside each catalogue row.  Ids that the
    catalogue does not hold change nothing; one update per item is expected.
    """
    known = updates.join(catalogue.select("item_id"), "item_id", "left_semi")
    after = (catalogue.join(known, "item_id", "left")
             .withColumn("current_status", F.coalesce("new_status", "current_status")).select(*catalogue.columns))
    already = log_lost_items(catalogue, as_of)
    log = log_lost_items(known.withColumnRenamed("new_status", "current_status"), as_of, _max_id(already, "lost_removed_id"))
    return {"catalogue": after, "log": already.unionByName(log),
            "result": after.select("item_id", "current_status").join(log, "item_id", "left")
            .select("item_id", "current_status", "lost_removed_id", "date_lost_removed")}


def _max_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(col)).first()[0] or 0)


def apply_loan_changes(log: DataFrame, members: DataFrame, catalogue: DataFrame, fines: DataFrame,
                       as_of=AS_OF) -> dict[str, DataFrame]:
    """The whole loan cascade for a write log against the tables on file.

    Returns the accepted current loans with their live fine and item status
    ('loans_out'), the rejected loans ('quarantine'), and the next 'loans', 'fines'
    and 'catalogue'.  A late loan keeps one live fine of 0.10 per overdue day under
    its smallest fine id on file, or a new id above all on file; a replay therefore
    changes nothing.
    """
    return loan_cascade(current_loans(log, as_of), released_loans(log), members, catalogue, fines)


def loan_cascade(current: DataFrame, released: DataFrame, members: DataFrame, catalogue: DataFrame,
                 fines: DataFrame) -> dict[str, DataFrame]:
    """The cascade from current loans and the ids of loans whose item is released."""
    member_ids = members.select("member_id").distinct()
    item_ids = catalogue.select("item_id").distinct()
    accepted = current.join(member_ids, "member_id", "left_semi").join(item_ids, "item_id", "left_semi")
    quarantine = (current.join(accepted.select("loan_id"), "loan_id", "left_anti")
                  .withColumn("reason", F.lit("unknown member or item")))

    first_fine = fines.groupBy("loan_id").agg(F.min("fine_id").alias("fine_id"))
    first_fine = first_fine.join(fines.select("fine_id", "amount_owed"), "fine_id")
    late = accepted.filter(F.col("overdue_days") > 0).select("loan_id", "overdue_days")
    amount = (F.col("overdue_days").cast("decimal(19,4)") * F.lit(FINE_PER_DAY).cast("decimal(19,4)")
              ).cast("decimal(19,4)")
    reused = late.join(first_fine.select("loan_id", "fine_id"), "loan_id")
    fresh = assign_keys(late.join(first_fine, "loan_id", "left_anti"), "loan_id", _max_id(fines, "fine_id"),
                        "fine_id")
    live = (reused.unionByName(fresh.select("loan_id", "overdue_days", "fine_id"))
            .select("fine_id", "loan_id", amount.alias("amount_owed")))
    next_fines = fines.join(live.select("fine_id"), "fine_id", "left_anti").unionByName(live)

    released_items = (released.join(accepted.select("loan_id", "item_id"), "loan_id")
                      .select("item_id").distinct().withColumn("_released", F.lit(True)))
    next_catalogue = (catalogue.join(released_items, "item_id", "left")
                      .withColumn("current_status", F.when(F.col("_released"), F.lit("Available"))
                                  .otherwise(F.col("current_status")))
                      .drop("_released").select(*catalogue.columns))

    shown_fine = (late.select("loan_id").join(live, "loan_id")
                  .unionByName(first_fine.join(late.select("loan_id"), "loan_id", "left_anti")
                               .select("fine_id", "loan_id", "amount_owed")))
    out = (accepted.join(shown_fine, "loan_id", "left")
           .join(next_catalogue.select("item_id", F.col("current_status").alias("item_status")), "item_id", "left")
           .select("loan_id", "member_id", "item_id", "loan_date", "return_date", "due_date",
                   "overdue_days", "fine_id", "amount_owed", "item_status"))
    return {"loans_out": out, "quarantine": quarantine, "loans": accepted, "fines": next_fines,
            "catalogue": next_catalogue}


def _normalised_text(col: Column) -> Column:
    return F.lower(F.rtrim(col))


MEMBER_FIELDS = ["first_name", "last_name", "contact_address", "dob", "email_address",
                 "telephone_number", "user_name", "pwd", "date_joined", "date_left"]


def apply_member_requests(members: DataFrame, requests: DataFrame, key: str | None = None,
                          start_after: int | None = None, current: DataFrame | None = None,
                          prior_inserts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply insert and update requests in seq order.

    Inserts are rejected, first reason wins, for an email or then a user name already
    held by a stored member or by an earlier insert (ignoring case and trailing
    spaces), or for breaking a member rule; accepted inserts get consecutive ids after
    the largest stored id.  Updates name a stored member and overwrite all ten fields;
    of several valid updates of one member the highest seq wins.  Returns 'outcomes'
    (seq, action, member_id, outcome), the next 'members' (pwd of inserted and
    updated members encrypted when ``key`` is given) and the 'rejected' requests (pwd
    encrypted too, or left out without a key).

    For a run split into batches, ``current`` is the members table after the earlier
    batches (the base of the next table), ``prior_inserts`` holds the normalised
    (field, value) keys of every earlier insert, and ``start_after`` the last id given.
    """
    stored = members.distinct()
    base_members = current if current is not None else stored
    reqs = requests.dropDuplicates(["seq"])
    invalid = F.size(broken_rules(member_rules())) > 0
    reqs = reqs.withColumn("_invalid", invalid)

    inserts = reqs.filter(F.col("action") == "insert")
    updates = reqs.filter(F.col("action") == "update")

    def first_seq(col: str) -> DataFrame:
        norm = _normalised_text(F.col(col))
        return (inserts.filter(F.col(col).isNotNull()).groupBy(norm.alias("_k"))
                .agg(F.min("seq").alias(f"_first_{col}")))

    def stored_keys(col: str) -> DataFrame:
        keys = stored.filter(F.col(col).isNotNull()).select(_normalised_text(F.col(col)).alias("_k"))
        if prior_inserts is not None:
            keys = keys.unionByName(prior_inserts.filter(F.col("field") == col).select(F.col("value").alias("_k")))
        return keys.distinct().withColumn(f"_stored_{col}", F.lit(True))

    checked = inserts
    for col in ("email_address", "user_name"):
        keyed = checked.withColumn("_k", _normalised_text(F.col(col)))
        keyed = keyed.join(first_seq(col), "_k", "left").join(stored_keys(col), "_k", "left")
        checked = keyed.withColumn(
            f"_clash_{col}", F.coalesce(F.col(f"_stored_{col}"), F.lit(False))
            | (F.col(f"_first_{col}") < F.col("seq"))).drop("_k", f"_first_{col}", f"_stored_{col}")
    ins_outcome = (F.when(F.col("_clash_email_address"), "email_exists")
                   .when(F.col("_clash_user_name"), "user_name_exists")
                   .when(F.col("_invalid"), "invalid").otherwise("inserted"))
    ins = checked.withColumn("outcome", ins_outcome)
    base = _max_id(stored, "member_id") if start_after is None else start_after
    accepted_ins = assign_keys(ins.filter(F.col("outcome") == "inserted").drop("member_id"), "seq", base,
                               "member_id")
    ins_out = (ins.filter(F.col("outcome") != "inserted").withColumn("member_id", F.lit(None).cast("bigint"))
               .select("seq", "action", "member_id", "outcome")
               .unionByName(accepted_ins.select("seq", "action", "member_id", F.col("outcome"))))

    known = stored.select("member_id").distinct().withColumn("_known", F.lit(True))
    upd = updates.join(known, "member_id", "left")
    upd = upd.withColumn("_status", F.when(F.col("_known").isNull(), "unknown_id")
                         .when(F.col("_invalid"), "invalid").otherwise("valid"))
    last_valid = (upd.filter(F.col("_status") == "valid").groupBy("member_id")
                  .agg(F.max("seq").alias("_last")))
    upd = upd.join(last_valid, "member_id", "left").withColumn(
        "outcome", F.when(F.col("_status") != "valid", F.col("_status"))
        .when(F.col("seq") == F.col("_last"), "updated").otherwise("superseded"))
    upd_out = upd.select("seq", "action", "member_id", "outcome")

    winners = upd.filter(F.col("outcome") == "updated").select("member_id", *MEMBER_FIELDS)
    new_rows = accepted_ins.select("member_id", *MEMBER_FIELDS)
    changed = winners.unionByName(new_rows)
    if key is not None:
        changed = encrypt_column(changed, "pwd", key)
    next_members = (base_members.join(winners.select("member_id"), "member_id", "left_anti")
                    .unionByName(changed.select(*stored.columns)))
    outcomes = ins_out.unionByName(upd_out)
    rejected = (reqs.join(outcomes.filter(F.col("outcome").isin("inserted", "updated", "superseded"))
                          .select("seq"), "seq", "left_anti")
                .join(outcomes.select("seq", F.col("outcome").alias("reason")), "seq")
                .drop("_invalid"))
    rejected = rejected.drop("pwd") if key is None else encrypt_column(rejected, "pwd", key)
    insert_keys = inserts.select(F.explode(F.array(
        F.struct(F.lit("email_address").alias("field"), _normalised_text(F.col("email_address")).alias("value")),
        F.struct(F.lit("user_name").alias("field"), _normalised_text(F.col("user_name")).alias("value")))))
    insert_keys = insert_keys.select("col.*").filter(F.col("value").isNotNull()).distinct()
    return {"outcomes": outcomes, "members": next_members, "rejected": rejected,
            "insert_keys": insert_keys}


# ---- jobs ---------------------------------------------------------------------------

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def _current(spark, root):
    return current_loans(_t(spark, root, "loans"))


def run_current_loans(spark, root):
    """Merge the write log and write the current loans table; returns the stored rows."""
    path = new_run_dir(spark, "current_loans") + "/loans"
    current_loans(_t(spark, root, "loans")).write.parquet(path)
    return spark.read.parquet(path)


def run_search_catalogue(spark, root): return search_catalogue(_t(spark, root, "catalogue"), "the")
def run_member_by_id(spark, root): return member_by_id(_t(spark, root, "members"), 6)


def run_near_due_loans(spark, root):
    return near_due_loans(_current(spark, root), _t(spark, root, "catalogue"))


def run_loan_history(spark, root):
    return loan_history(_current(spark, root), _t(spark, root, "members"), _t(spark, root, "catalogue"),
                        _t(spark, root, "fines"))


def run_item_loan_status(spark, root):
    return item_loan_status(_current(spark, root), _t(spark, root, "catalogue"), 8)


def run_overdue_members(spark, root):
    return overdue_members(_current(spark, root), _t(spark, root, "members"))


def run_loans_on_date(spark, root): return loans_on_date(_current(spark, root))
def run_membership_trend(spark, root): return membership_trend(_t(spark, root, "members"))


def _tables(spark, root):
    return {t: _t(spark, root, t) for t in ("members", "catalogue", "loans", "fines")}


def run_required_and_width_violations(spark, root):
    return required_and_width_violations(_tables(spark, root))


def run_format_violations(spark, root):
    return format_violations(_t(spark, root, "members"), _t(spark, root, "catalogue"))


def run_unique_violations(spark, root):
    return unique_violations(_t(spark, root, "members"), _t(spark, root, "catalogue"), _t(spark, root, "fines"))


def run_foreign_key_orphans(spark, root):
    t = _tables(spark, root)
    return foreign_key_orphans(t["loans"], t["members"], t["catalogue"], t["fines"])


def run_domain_violations(spark, root): return domain_violations(_t(spark, root, "catalogue"))


def run_log_lost_items(spark, root):
    """Append the lost and removed items of the catalogue batch to an empty log."""
    entries = log_lost_items(_t(spark, root, "catalogue"))
    path = new_run_dir(spark, "lost_removed") + "/lost_removed"
    entries.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def run_apply_loan_changes(spark, root):
    """Merge the log once into stored current loans and released ids, then run the cascade."""
    t = _tables(spark, root)
    run = new_run_dir(spark, "loan_changes")
    current = create_table_as(current_loans(t["loans"]), f"{run}/current")
    released = create_table_as(released_loans(t["loans"]), f"{run}/released")
    out = loan_cascade(current, released, t["members"], t["catalogue"], t["fines"])
    for name in ("quarantine", "loans", "fines", "catalogue", "loans_out"):
        out[name].write.parquet(f"{run}/{name}")
    return spark.read.parquet(f"{run}/loans_out")


def password_key(spark: SparkSession) -> str:
    """The key that protects stored passwords, from the setting ``spark.tabulon.passwordKey``.

    Without the setting each run draws its own key and forgets it, so the passwords it
    stores can't be read back.
    """
    return spark.conf.get("spark.tabulon.passwordKey", None) or token_hex(16)


def run_apply_member_requests(spark, root):
    out = apply_member_requests(_t(spark, root, "members"), _t(spark, root, "member_requests"), password_key(spark))
    run = new_run_dir(spark, "member_requests")
    for name in ("members", "rejected", "outcomes"):
        out[name].write.parquet(f"{run}/{name}")
    return spark.read.parquet(f"{run}/outcomes")


# ---- SQL of the expected results (DuckDB dialect) for tests -------------------------------------

CURRENT_LOANS_SQL = """
SELECT loan_id, member_id, item_id, loan_date, return_date, loan_date + 30 AS due_date,
       CAST(greatest(0, date_diff('day', loan_date + 30, coalesce(return_date, DATE '2024-07-01')))
            AS INTEGER) AS overdue_days
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY written_at DESC,
             return_date IS NULL, return_date DESC, member_id, item_id, loan_date) AS rn FROM loans)
WHERE rn = 1"""


def _with_current(body: str) -> str:
    return f"WITH cur AS ({CURRENT_LOANS_SQL}),\nm AS (SELECT DISTINCT * FROM members)\n{body}"


SEARCH_CATALOGUE_SQL = "SELECT * FROM catalogue WHERE lower(title) LIKE '%the%'"
MEMBER_BY_ID_SQL = "SELECT DISTINCT * FROM members WHERE member_id = 6"
NEAR_DUE_LOANS_SQL = _with_current("""
SELECT c.loan_id, k.title, c.due_date FROM cur c JOIN catalogue k ON k.item_id = c.item_id
WHERE c.return_date IS NULL AND c.due_date <= DATE '2024-07-01' + 5""")
LOAN_HISTORY_SQL = _with_current("""
SELECT c.loan_id, m.first_name || ' ' || m.last_name AS borrower_name, k.title, c.loan_date, c.due_date,
       f.fine_id, f.amount_owed
FROM cur c JOIN m ON m.member_id = c.member_id JOIN catalogue k ON k.item_id = c.item_id
LEFT JOIN fines f ON f.loan_id = c.loan_id""")
ITEM_LOAN_STATUS_SQL = _with_current("""
SELECT c.loan_id, c.item_id, c.loan_date, c.return_date, k.current_status
FROM cur c JOIN catalogue k ON k.item_id = c.item_id WHERE c.item_id = 8""")
OVERDUE_MEMBERS_SQL = _with_current("""
SELECT c.loan_id, c.member_id, m.first_name || ' ' || m.last_name AS full_name, c.overdue_days
FROM cur c JOIN m ON m.member_id = c.member_id WHERE c.overdue_days > 0""")
LOANS_ON_DATE_SQL = _with_current("SELECT loan_date, count(*) AS total_loans FROM cur GROUP BY loan_date")
MEMBERSHIP_TREND_SQL = """
SELECT strftime(date_joined, '%Y') AS time_period, count(*) AS members_joined,
       count(date_left) AS members_left
FROM (SELECT DISTINCT * FROM members) GROUP BY 1"""


def _rules_sql(table: str, rules: dict[str, str]) -> str:
    key = KEYS[table]
    return " UNION ".join(
        f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS row_key, '{name}' AS rule "
        f"FROM {table} WHERE ({test}) IS FALSE" for name, test in rules.items())


def _required_width_sql(table: str) -> dict[str, str]:
    rules = {f"required:{c}": f"{c} IS NOT NULL" for c in REQUIRED[table]}
    rules.update({f"width:{c}": f"length(rtrim({c})) <= {n}" for c, n in WIDTHS[table].items()})
    return rules


REQUIRED_AND_WIDTH_VIOLATIONS_SQL = " UNION ".join(
    _rules_sql(t, _required_width_sql(t)) for t in ("members", "catalogue", "loans", "fines"))


def _cap_sql(c: str) -> str:
    return f"rtrim({c}) = upper(substr(rtrim({c}), 1, 1)) || lower(substr(rtrim({c}), 2))"


FORMAT_VIOLATIONS_SQL = (_rules_sql("members", {
    "format:first_name": _cap_sql("first_name"),
    "format:last_name": _cap_sql("last_name"),
    "format:email_address": "rtrim(email_address) LIKE '_%@_%._%'",
    "format:user_name": "length(rtrim(user_name)) >= 4 AND rtrim(user_name) = lower(rtrim(user_name))",
    "format:pwd": "length(rtrim(pwd)) >= 8",
}) + " UNION " + _rules_sql("catalogue", {
    "format:year_of_publication": "month(year_of_publication) = 1 AND day(year_of_publication) = 1"}))

UNIQUE_VIOLATIONS_SQL = """
SELECT 'members' AS table_name, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS key_value,
       count(*) AS n_rows FROM members WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
UNION ALL
SELECT 'members', 'user_name', lower(rtrim(user_name)), count(*) FROM members
WHERE user_name IS NOT NULL GROUP BY lower(rtrim(user_name)) HAVING count(*) > 1
UNION ALL
SELECT 'catalogue', 'item_id', CAST(item_id AS VARCHAR), count(*) FROM catalogue
WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'fines', 'fine_id', CAST(fine_id AS VARCHAR), count(*) FROM fines
WHERE fine_id IS NOT NULL GROUP BY fine_id HAVING count(*) > 1"""
FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'loans' AS child_table, 'member_id' AS child_column, member_id AS orphan_id, count(*) AS n_rows
FROM loans WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members
  WHERE member_id IS NOT NULL) GROUP BY member_id
UNION ALL
SELECT 'loans', 'item_id', item_id, count(*) FROM loans WHERE item_id IS NOT NULL
  AND item_id NOT IN (SELECT item_id FROM catalogue WHERE item_id IS NOT NULL) GROUP BY item_id
UNION ALL
SELECT 'fines', 'loan_id', loan_id, count(*) FROM fines WHERE loan_id IS NOT NULL
  AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL) GROUP BY loan_id"""
DOMAIN_VIOLATIONS_SQL = f"""
SELECT item_id, 'item_type' AS column_name, item_type AS value FROM catalogue
WHERE lower(rtrim(item_type)) NOT IN ({", ".join(repr(v.lower()) for v in ITEM_TYPES)})
UNION ALL
SELECT item_id, 'current_status', current_status FROM catalogue
WHERE lower(rtrim(current_status)) NOT IN ({", ".join(repr(v.lower()) for v in ITEM_STATUSES)})"""
LOG_LOST_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY item_id) AS BIGINT) AS lost_removed_id, item_id,
       DATE '2024-07-01' AS date_lost_removed
FROM catalogue WHERE lower(rtrim(current_status)) = 'lost/removed'"""
APPLY_LOAN_CHANGES_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
acc AS (SELECT * FROM cur WHERE member_id IN (SELECT member_id FROM members)
        AND item_id IN (SELECT item_id FROM catalogue)),
ff AS (SELECT loan_id, min(fine_id) AS fine_id FROM fines GROUP BY loan_id),
ffa AS (SELECT ff.loan_id, ff.fine_id, f.amount_owed FROM ff JOIN fines f ON f.fine_id = ff.fine_id),
late AS (SELECT loan_id, overdue_days FROM acc WHERE overdue_days > 0),
newids AS (SELECT loan_id, (SELECT coalesce(max(fine_id), 0) FROM fines)
                  + row_number() OVER (ORDER BY loan_id) AS fine_id
           FROM late WHERE loan_id NOT IN (SELECT loan_id FROM ff)),
live AS (SELECT l.loan_id, coalesce(ff.fine_id, n.fine_id) AS fine_id,
                CAST(l.overdue_days * CAST(0.10 AS DECIMAL(19,4)) AS DECIMAL(19,4)) AS amount
         FROM late l LEFT JOIN ff ON ff.loan_id = l.loan_id LEFT JOIN newids n ON n.loan_id = l.loan_id),
w AS (SELECT DISTINCT loan_id, member_id, item_id, loan_date, return_date, written_at FROM loans),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY written_at,
        return_date IS NULL DESC, return_date, member_id, item_id, loan_date) AS rn FROM w) WHERE rn = 1),
rel AS (SELECT DISTINCT w.loan_id FROM w WHERE w.return_date IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM e WHERE e.loan_id = w.loan_id AND e.written_at = w.written_at
          AND e.member_id = w.member_id AND e.item_id = w.item_id AND e.loan_date = w.loan_date
          AND e.return_date = w.return_date)),
rel_items AS (SELECT DISTINCT a.item_id FROM acc a JOIN rel ON rel.loan_id = a.loan_id)
SELECT a.loan_id, a.member_id, a.item_id, a.loan_date, a.return_date, a.due_date, a.overdue_days,
       CASE WHEN a.overdue_days > 0 THEN lv.fine_id ELSE ffa.fine_id END AS fine_id,
       CASE WHEN a.overdue_days > 0 THEN lv.amount ELSE ffa.amount_owed END AS amount_owed,
       CASE WHEN a.item_id IN (SELECT item_id FROM rel_items) THEN 'Available'
            ELSE k.current_status END AS item_status
FROM acc a LEFT JOIN live lv ON lv.loan_id = a.loan_id LEFT JOIN ffa ON ffa.loan_id = a.loan_id
JOIN catalogue k ON k.item_id = a.item_id"""


# ---- typed loading, snapshots and the nightly run -----------------------------------


def _reasons(df: DataFrame, rules: dict[str, Column], extra: list[Column]) -> DataFrame:
    return df.withColumn("reasons", F.array_compact(F.concat(broken_rules(rules), F.array(*extra))))


def _repeated(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Flag rows whose ``expr`` value is held by another distinct row."""
    counts = df.groupBy(expr.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    flagged = df.withColumn("_v", expr).join(counts.filter(F.col("_c") > 1), "_v", "left")
    return flagged.withColumn(name, F.col("_c").isNotNull() & F.col("_v").isNotNull()).drop("_v", "_c")


def load_library_tables(tables: dict[str, DataFrame], run: str | None = None) -> dict[str, DataFrame]:
    """Split each lending table into loaded rows and rejected rows with their reasons.

    Rows are read once (identical rows merged, loans reduced to current loans), then
    rejected for any declared rule, a repeated key or user name, or a parent row that
    did not load.  Returns per-table 'loaded:<t>' and 'rejected:<t>' frames and a
    'counts' frame (table_name, rows_read, rows_loaded, rows_rejected).  With a ``run``
    folder, each table's checked rows are written there once, and all results, and the
    tables that refer to it, read them back.
    """
    out, counts, reads = {}, [], []
    distinct = {"members": tables["members"].distinct(), "catalogue": tables["catalogue"].distinct(),
                "loans": current_loans(tables["loans"]).drop("due_date", "overdue_days").distinct(),
                "fines": tables["fines"].distinct()}
    rules = {t: required_and_width_rules(REQUIRED[t], WIDTHS[t]) for t in distinct}
    rules["members"].update(member_format_rules())
    rules["catalogue"].update(catalogue_format_rules())
    rules["catalogue"].update({f"domain:{c}": in_dom for c, in_dom in (
        ("item_type", F.lower(F.rtrim(F.col("item_type"))).isin([v.lower() for v in ITEM_TYPES])),
        ("current_status", F.lower(F.rtrim(F.col("current_status"))).isin([v.lower() for v in ITEM_STATUSES])))})
    parents = {"loans": [("member_id", "members"), ("item_id", "catalogue")], "fines": [("loan_id", "loans")]}
    for t in ("members", "catalogue", "loans", "fines"):
        df = _repeated(distinct[t], F.col(KEYS[t]), "_dup_key")
        extra = [F.when(F.col("_dup_key"), F.lit("unique:" + KEYS[t]))]
        if t == "members":
            df = _repeated(df, user_name_key(F.col("user_name")), "_dup_name")
            extra.append(F.when(F.col("_dup_name"), F.lit("unique:user_name")))
        for col, parent in parents.get(t, []):
            keys = out[f"loaded:{parent}"].select(F.col(KEYS[parent] if parent != "loans" else "loan_id")
                                                   .alias(col)).distinct().withColumn(f"_has_{col}", F.lit(True))
            df = df.join(keys, col, "left")
            extra.append(F.when(F.col(f"_has_{col}").isNull() & F.col(col).isNotNull(), F.lit(f"foreign_key:{col}")))
        checked = _reasons(df, rules[t], extra)
        if run is not None:
            checked = create_table_as(checked, f"{run}/checked/{t}")
        cols = distinct[t].columns
        out[f"loaded:{t}"] = checked.filter(F.size("reasons") == 0).select(*cols)
        out[f"rejected:{t}"] = checked.filter(F.size("reasons") > 0).select(
            F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("row_key"), "reasons")
        counts.append(checked.agg(F.count_if(F.size("reasons") == 0).alias("rows_loaded"),
                                  F.count_if(F.size("reasons") > 0).alias("rows_rejected"))
                      .select(F.lit(t).alias("table_name"), "rows_loaded", "rows_rejected"))
        reads.append(tables[t].agg(F.count(F.lit(1)).alias("rows_read"))
                     .select(F.lit(t).alias("table_name"), "rows_read"))
    loaded_counts, read_counts = counts[0], reads[0]
    for c, r in zip(counts[1:], reads[1:]):
        loaded_counts, read_counts = loaded_counts.unionByName(c), read_counts.unionByName(r)
    out["counts"] = read_counts.join(loaded_counts, "table_name").select(
        "table_name", "rows_read", "rows_loaded", "rows_rejected")
    return out


def run_load_library_tables(spark, root):
    run = new_run_dir(spark, "library_load")
    loaded = load_library_tables(_tables(spark, root), run)
    for t in ("members", "catalogue", "loans", "fines"):
        loaded[f"loaded:{t}"].write.parquet(f"{run}/{t}")
    quarantine = loaded["rejected:members"]
    for t in ("catalogue", "loans", "fines"):
        quarantine = quarantine.unionByName(loaded[f"rejected:{t}"])
    quarantine.write.parquet(f"{run}/quarantine")
    loaded["counts"].write.parquet(f"{run}/counts")
    return spark.read.parquet(f"{run}/counts")


SNAPSHOT_TABLES = ("members", "catalogue", "loans", "fines")


def run_library_snapshot_manifest(spark, root):
    """Snapshot the four tables, write the manifest last, and verify a read-back."""
    folder = new_run_dir(spark, "library_snapshot")
    write_snapshot(spark, _tables(spark, root), folder)
    return verify_snapshot(spark, folder, SNAPSHOT_TABLES)


def run_library_nightly_batch(spark, root):
    """Load and validate, apply member requests and loan changes, log lost items, then
    snapshot the next tables and verify them.

    Every step works on the rows that the step before accepted; rejected rows go to the
    quarantine.  Returns one row per step and table: step, table_name, rows, verified
    (set for snapshots only).
    """
    run = new_run_dir(spark, "library_nightly")
    done = []

    def keep(step: str, name: str, df: DataFrame) -> DataFrame:
        table = create_table_as(df, f"{run}/{step}/{name}")
        done.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(name).alias("table_name"), "rows", F.lit(None).cast("boolean").alias("verified")))
        return table

    log = _t(spark, root, "loans")
    loaded = load_library_tables(_tables(spark, root), run)
    t = {name: keep("load", name, loaded[f"loaded:{name}"]) for name in SNAPSHOT_TABLES}
    keep("load", "quarantine", reduce(DataFrame.unionByName, [loaded[f"rejected:{name}"] for name in SNAPSHOT_TABLES]))

    members = apply_member_requests(t["members"], _t(spark, root, "member_requests"), password_key(spark))
    next_members = keep("member_requests", "members", members["members"])
    keep("member_requests", "rejected", members["rejected"])

    accepted_log = log.join(t["loans"].select("loan_id"), "loan_id", "left_semi")
    current = create_table_as(overdue_days(loan_due_date(t["loans"])), f"{run}/current_loans")
    released = create_table_as(released_loans(accepted_log), f"{run}/released_loans")
    loans = loan_cascade(current, released, next_members, t["catalogue"], t["fines"])
    changed = {name: keep("loan_changes", name, loans[name]) for name in ("loans", "fines", "catalogue", "quarantine")}
    keep("log_lost_items", "lost_removed", log_lost_items(changed["catalogue"]))

    write_snapshot(spark, {"members": next_members, **{n: changed[n] for n in ("catalogue", "loans", "fines")}}, f"{run}/snapshot")
    verified = verify_snapshot(spark, f"{run}/snapshot", SNAPSHOT_TABLES)
    done.append(verified.select(F.lit("snapshot").alias("step"), "table_name", F.col("row_count").alias("rows"),
                                F.col("matches").alias("verified")))
    return reduce(DataFrame.unionByName, done)


def _load_sql() -> str:
    def rule_sql(table: str) -> list[str]:
        tests = [f"{c} IS NOT NULL" for c in REQUIRED[table]]
        tests += [f"length(rtrim({c})) <= {n}" for c, n in WIDTHS[table].items()]
        if table == "members":
            tests += [_cap_sql("first_name"), _cap_sql("last_name"), "rtrim(email_address) LIKE '_%@_%._%'",
                      "length(rtrim(user_name)) >= 4 AND rtrim(user_name) = lower(rtrim(user_name))",
                      "length(rtrim(pwd)) >= 8"]
        if table == "catalogue":
            tests += ["month(year_of_publication) = 1 AND day(year_of_publication) = 1",
                      f"lower(rtrim(item_type)) IN ({', '.join(repr(v.lower()) for v in ITEM_TYPES)})",
                      f"lower(rtrim(current_status)) IN ({', '.join(repr(v.lower()) for v in ITEM_STATUSES)})"]
        return [f"({t}) IS FALSE" for t in tests]

    def bad(table: str, alias: str, extra: list[str]) -> str:
        key = KEYS[table]
        conds = rule_sql(table) + [f"{key} IN (SELECT {key} FROM d_{table} GROUP BY {key} HAVING count(*) > 1)"]
        return " OR ".join([f"coalesce({c}, false)" for c in conds + extra])

    member_extra = ["lower(rtrim(user_name)) IN (SELECT lower(rtrim(user_name)) FROM d_members "
                    "GROUP BY 1 HAVING count(*) > 1)"]
    loan_extra = ["(member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM ok_members))",
                  "(item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM ok_catalogue))"]
    fine_extra = ["(loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM ok_loans))"]
    return f"""
WITH d_members AS (SELECT DISTINCT * FROM members),
d_catalogue AS (SELECT DISTINCT * FROM catalogue),
d_loans AS (SELECT DISTINCT loan_id, member_id, item_id, loan_date, return_date FROM ({CURRENT_LOANS_SQL})),
d_fines AS (SELECT DISTINCT * FROM fines),
f_members AS (SELECT *, {bad('members', 'm', member_extra)} AS bad FROM d_members),
ok_members AS (SELECT * FROM f_members WHERE NOT bad),
f_catalogue AS (SELECT *, {bad('catalogue', 'c', [])} AS bad FROM d_catalogue),
ok_catalogue AS (SELECT * FROM f_catalogue WHERE NOT bad),
f_loans AS (SELECT *, {bad('loans', 'l', loan_extra)} AS bad FROM d_loans),
ok_loans AS (SELECT * FROM f_loans WHERE NOT bad),
f_fines AS (SELECT *, {bad('fines', 'f', fine_extra)} AS bad FROM d_fines)
SELECT 'members' AS table_name, (SELECT count(*) FROM members) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected FROM f_members
UNION ALL SELECT 'catalogue', (SELECT count(*) FROM catalogue), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad) FROM f_catalogue
UNION ALL SELECT 'loans', (SELECT count(*) FROM loans), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad) FROM f_loans
UNION ALL SELECT 'fines', (SELECT count(*) FROM fines), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad) FROM f_fines"""


LOAD_LIBRARY_TABLES_SQL = _load_sql()
