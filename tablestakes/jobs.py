"""Ready-made jobs over a folder of tables.

Each function takes a session and the folder holding the input tables
(``hand_logs.parquet``: raw log files as ``path, modified_at, size,
content``; ``log_drops.parquet``: log deliveries as ``path, arrived_at, size,
content``; ``final_logs.parquet``: logs of finished tournaments, shaped like
``hand_logs``; ``player_hands.parquet``: a converted table) and returns a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestakes.functions.arrays import explode_kept
from tablestakes.operators import dimensions as dims
from tablestakes.operators import events as ev
from tablestakes.operators import extract as ex
from tablestakes.operators import hands as hd
from tablestakes.operators import play
from tablestakes.operators import privacy as pv
from tablestakes.operators import reports as rp
from tablestakes.operators.strength import build_fact_player_action, with_hand_strength
from tablestakes.operators.validate import quarantine_hands
from tablestakes.plans import convert as cv
from tablestakes.plans import model as md
from tablestakes.plans.recover import recover_failed
from tablestakes.schemas import PLAYER_HANDS
from tablestakes.session import frozen, work_dir
from tablestakes.sources import logs as lg
from tablestakes.sources.tables import load_player_hands, unmodelable
from tablestakes.streaming.ingest import IncrementalIngest
from tablestakes.streaming.release import SharedRelease

SALT = "salt"


def _hand_logs(spark: SparkSession, tables: str, name: str = "hand_logs") -> DataFrame:
    return lg.spread_thin_input(spark.read.parquet(f"{tables}/{name}.parquet"))


def _player_hands(spark: SparkSession, tables: str) -> DataFrame:
    return load_player_hands(spark, f"{tables}/player_hands.parquet")


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return hd.file_frame(lg.scan_logs(_hand_logs(spark, tables)))


def _players(spark: SparkSession, tables: str, all_verbs: bool = False) -> DataFrame:
    return ex.player_rows(hd.hand_rows(_files(spark, tables)), all_verbs)


def _hand_sections(spark: SparkSession, tables: str) -> DataFrame:
    return ex.with_hand_sections(hd.hand_rows(_files(spark, tables)))


# ------------------------------------------------------------------ conversion


def scan_logs(spark: SparkSession, tables: str) -> DataFrame:
    return lg.scan_logs(_hand_logs(spark, tables))


def split_hands(spark: SparkSession, tables: str) -> DataFrame:
    return hd.split_hands(scan_logs(spark, tables))


def dedupe_hands(spark: SparkSession, tables: str) -> DataFrame:
    return hd.dedupe_hands(scan_logs(spark, tables))


def validate_hands(spark: SparkSession, tables: str) -> DataFrame:
    """The hands of rejected files, written as a quarantine table."""
    return frozen(quarantine_hands(_files(spark, tables)), "quarantine")


def _converted(spark: SparkSession, tables: str, per_hand: bool = False) -> tuple[cv.Conversion, str]:
    """A conversion written to a fresh folder: converted table, quarantine, ledger."""
    out = work_dir(spark, "conversion")
    conv = cv.convert(_hand_logs(spark, tables), per_hand)
    cv.write_conversion(conv, f"{out}/player_hands", f"{out}/quarantine", f"{out}/ledger")
    return conv, out


def conversion_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger of a conversion, written after its data."""
    return spark.read.parquet(f"{_converted(spark, tables)[1]}/ledger")


def write_player_hands(spark: SparkSession, tables: str) -> DataFrame:
    """The output key of every valid file, and whether it was written."""
    return _converted(spark, tables)[0].assignments


def convert_logs(spark: SparkSession, tables: str) -> DataFrame:
    """The converted table, written with its quarantine and ledger."""
    return load_player_hands(spark, f"{_converted(spark, tables)[1]}/player_hands")


def convert_logs_per_hand(spark: SparkSession, tables: str) -> DataFrame:
    """As ``convert_logs``, dropping bad hands alone."""
    return load_player_hands(spark, f"{_converted(spark, tables, per_hand=True)[1]}/player_hands")


def build_player_hands(spark: SparkSession, tables: str) -> DataFrame:
    return _players(spark, tables)


def extract_tournament_context(spark: SparkSession, tables: str) -> DataFrame:
    files = _files(spark, tables)
    ctx = F.struct(*[F.col(c) for c in hd.CONTEXT_COLUMNS])
    rows = explode_kept(files, F.when(F.col("n_hands") > 0, F.array(ctx)), "_c", ["source_file"])
    return rows.select("source_file", "_c.*")


def extract_hand_headers(spark: SparkSession, tables: str) -> DataFrame:
    rows = hd.hand_rows(_files(spark, tables))
    return rows.select("source_file", "HandID", "TableID", "Level", "Blinds", "Ante", "OwnersHand", "Playing")


def normalize_hand_times(spark: SparkSession, tables: str) -> DataFrame:
    rows = hd.hand_rows(_files(spark, tables))
    return rows.select("source_file", "HandID", "HandStartTimeCET", "HandStartTimeLocal", "HandTimezone")


def extract_boards(spark: SparkSession, tables: str) -> DataFrame:
    h = _hand_sections(spark, tables)
    return h.select("source_file", "HandID", *[c.alias(n) for n, c in ex.board_fields(F.col("_lines")).items()])


def extract_pots(spark: SparkSession, tables: str) -> DataFrame:
    h = _hand_sections(spark, tables)
    return h.select("source_file", "HandID", *[c.alias(n) for n, c in ex.pot_fields(F.col("_summary")).items()])


def _player_columns(spark: SparkSession, tables: str, cols: list[str], all_verbs: bool = False) -> DataFrame:
    return _players(spark, tables, all_verbs).select("source_file", "HandID", *cols)


def extract_seats(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ["Seat", "Player", "Stack", "Bounty", "Position"])


def extract_posts(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ["Player", "PostedAnte", "PostedBlind"])


ACTION_COLUMNS = ["Player", "PreflopAction", "FlopAction", "TurnAction", "RiverAction"]


def extract_actions(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ACTION_COLUMNS)


def extract_actions_all_verbs(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ACTION_COLUMNS, all_verbs=True)


def extract_all_ins(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(
        spark, tables, ["Player", "AnteAllIn", "PreflopAllIn", "FlopAllIn", "TurnAllIn", "RiverAllIn"]
    )


def extract_reveals(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ["Player", "RevealedCards", "CardCombination"])


def extract_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ["Player", "Result", "Balance", "UncalledReturned"])


def extract_bounties_won(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ["Player", "BountyWon"])


def extract_finishes(spark: SparkSession, tables: str) -> DataFrame:
    return _player_columns(spark, tables, ["Player", "FinalRank", "Prize"])


def tournament_finishes_from_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Where each player finished in each logged tournament, straight from logs."""
    rows = _players(spark, tables).where((F.col("TournID") != "Unknown") & F.col("Owner").isNotNull())
    rows = rows.withColumn("TournID", F.col("TournID").try_cast("bigint"))
    return dims.dim_final_rank_parts(rows)


def recover_failed_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Convert both log tables strictly, then add the good hands of failed files;
    returns the rows added."""
    out = work_dir(spark, "recovery")
    logs = _hand_logs(spark, tables).unionByName(_hand_logs(spark, tables, "final_logs"))
    book = cv.convert_folder(spark, logs, f"{out}/player_hands", f"{out}/quarantine", f"{out}/ledger")
    failed = book.where("status = 'FAIL'")
    return recover_failed(spark, logs, failed, f"{out}/player_hands", f"{out}/bad_hands", f"{out}/recovery_ledger")


def satellite_ticket_check(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets won in satellites against the winners' prizes."""
    files = hd.file_frame(lg.scan_logs(_hand_logs(spark, tables, "final_logs")))
    return play.satellite_tickets(hd.hand_rows(files))


def owner_roi(spark: SparkSession, tables: str) -> DataFrame:
    """Each owner's return on investment over their finished tournaments."""
    return play.owner_roi(cv.convert(_hand_logs(spark, tables, "final_logs")).player_hands)


# ------------------------------------------------------------------- modeling


def load_player_hands_job(spark: SparkSession, tables: str) -> DataFrame:
    return _player_hands(spark, tables)


def audit_player_hands(spark: SparkSession, tables: str) -> DataFrame:
    raw = spark.read.schema(PLAYER_HANDS).parquet(f"{tables}/player_hands.parquet")
    return rp.audit_player_hands(raw)


def dedupe_player_hands(spark: SparkSession, tables: str) -> DataFrame:
    """One row per player and hand; rows that can't be modeled are written to a
    quarantine table."""
    ph = _player_hands(spark, tables)
    unmodelable(ph).write.parquet(work_dir(spark, "unmodelable-rows"))
    return ev.dedupe_player_hands(ph)


def _events(spark: SparkSession, tables: str, per_owner: bool = False) -> DataFrame:
    return ev.model_events(_player_hands(spark, tables), per_owner)


EVENT_COLUMNS = ["TournID", "HandID", "Player", "Seat", "Round", "Action", "ActionIndex", "Amount"]


def post_events(spark: SparkSession, tables: str) -> DataFrame:
    return _events(spark, tables).where(F.col("ActionIndex") == 0).select(*EVENT_COLUMNS)


def explode_actions(spark: SparkSession, tables: str) -> DataFrame:
    return _events(spark, tables).select(*EVENT_COLUMNS)


def seat_anchors(spark: SparkSession, tables: str) -> DataFrame:
    return ev.with_anchors(ev.hand_players(_player_hands(spark, tables))).select(
        "TournID", "HandID", "bb_seat", "button_seat"
    )


def order_events(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["TournID", "HandID", "ActionOrder", "Player", "Seat", "Round", "Action", "ActionIndex", "Amount"]
    return _events(spark, tables).select(*cols)


def replay_bets(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["TournID", "HandID", "ActionOrder", "Player", "Action", "AddedValue", "TotalValue"]
    return _events(spark, tables).select(*cols)


def running_stack(spark: SparkSession, tables: str) -> DataFrame:
    return _events(spark, tables).select("TournID", "HandID", "ActionOrder", "Player", "Stack")


def running_pot(spark: SparkSession, tables: str) -> DataFrame:
    return _events(spark, tables).select("TournID", "HandID", "ActionOrder", "TotalPot")


def visible_board(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["TournID", "HandID", "ActionOrder", *[f"BoardC{k}" for k in range(1, 6)]]
    return _events(spark, tables).select(*cols)


def attach_holdings(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["TournID", "HandID", "ActionOrder", "OwnerC1", "OwnerC2", "RevealedC1", "RevealedC2"]
    return _events(spark, tables).select(*cols, "RevealedPokerHand", "Result", "Balance")


def score_hand_strength(spark: SparkSession, tables: str) -> DataFrame:
    scored = with_hand_strength(_events(spark, tables))
    return scored.select(
        "TournID",
        "HandID",
        "ActionOrder",
        "OwnerCombination",
        "OwnerCombinationScore",
        "RevealedCombination",
        "RevealedCombinationScore",
    )


def build_fact_player_action_job(spark: SparkSession, tables: str) -> DataFrame:
    """The event fact, written sorted by hand and order of play within files."""
    fact = build_fact_player_action(_player_hands(spark, tables))
    return frozen(fact.sortWithinPartitions("TournID", "HandID", "ActionOrder"), "fact")


def build_fact_per_owner(spark: SparkSession, tables: str) -> DataFrame:
    return build_fact_player_action(_player_hands(spark, tables), per_owner=True)


def build_dim_tournament(spark: SparkSession, tables: str) -> DataFrame:
    return dims.build_dim_tournament(_player_hands(spark, tables))


def build_dim_hand(spark: SparkSession, tables: str) -> DataFrame:
    return dims.build_dim_hand(_player_hands(spark, tables))


def build_dim_final_rank(spark: SparkSession, tables: str) -> DataFrame:
    return dims.build_dim_final_rank(_player_hands(spark, tables))


def write_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    return md.write_star_schema(spark, _player_hands(spark, tables), work_dir(spark, "star-schema"))


def pot_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return rp.pot_reconciliation(_player_hands(spark, tables))


def showdown_label_agreement(spark: SparkSession, tables: str) -> DataFrame:
    return rp.showdown_label_agreement(ev.dedupe_player_hands(_player_hands(spark, tables)))


def owner_registry(spark: SparkSession, tables: str) -> DataFrame:
    return rp.owner_registry(_player_hands(spark, tables))


def shared_hand_report(spark: SparkSession, tables: str) -> DataFrame:
    return rp.shared_hand_report(_player_hands(spark, tables))


def player_tendencies(spark: SparkSession, tables: str) -> DataFrame:
    return play.player_tendencies(_player_hands(spark, tables))


def preflop_line_profit(spark: SparkSession, tables: str) -> DataFrame:
    return play.preflop_line_profit(_player_hands(spark, tables))


# -------------------------------------------------------------------- privacy


def pseudonymize(spark: SparkSession, tables: str) -> DataFrame:
    return pv.pseudonymize_values(_player_hands(spark, tables), "Player", SALT)


def pseudonymize_blake2b(spark: SparkSession, tables: str) -> DataFrame:
    return pv.pseudonymize_values(_player_hands(spark, tables), "Player", SALT, algorithm="blake2b")


def anonymize_table(spark: SparkSession, tables: str) -> DataFrame:
    ph = _player_hands(spark, tables)
    owners = pv.owners_of(ev.with_numeric_ids(ph))
    return pv.anonymize_table(dims.build_dim_final_rank(ph), SALT, "keep-owner", owners)


def anonymize_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    _, manifest = md.shared_star_schema(_player_hands(spark, tables), "full", SALT, "supplied")
    return manifest


def manifest_distinct_estimates(spark: SparkSession, tables: str) -> DataFrame:
    ph = _player_hands(spark, tables)
    clear = {k: v for k, v in md.star_schema(ph).items() if k in md.SHARED_TABLES}
    released = {k: pv.anonymize_table(v, SALT, "full") for k, v in clear.items()}
    return pv.release_manifest(clear, released, "full", "supplied", exact=False)


def share_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    return md.share_star_schema(spark, _player_hands(spark, tables), work_dir(spark, "shared"), "full", SALT)


def share_keep_owner(spark: SparkSession, tables: str) -> DataFrame:
    """A release for a coach or study group, in which owners keep their names;
    returns the released fact as written."""
    out = work_dir(spark, "shared-keep-owner")
    md.share_star_schema(spark, _player_hands(spark, tables), out, "keep-owner", SALT)
    return spark.read.parquet(f"{out}/fact_player_action")


# ------------------------------------------------------------------ end to end


def logs_to_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Convert a folder of logs, write the converted table, quarantine and
    ledger, then model it into the four star-schema tables."""
    out = work_dir(spark, "logs-to-star")
    cv.convert_folder(spark, _hand_logs(spark, tables), f"{out}/player_hands", f"{out}/quarantine", f"{out}/ledger")
    converted = load_player_hands(spark, f"{out}/player_hands")
    return md.write_star_schema(spark, converted, f"{out}/star")


# ------------------------------------------------------------------ streaming


def _ingest(spark: SparkSession, tables: str) -> IncrementalIngest:
    """Stream the deliveries of ``log_drops.parquet`` into the existing table."""
    ingest = IncrementalIngest(spark, _player_hands(spark, tables), work_dir(spark, "ingest"))
    # A pattern, since a stream takes a single file only as one; the table may
    # also be a folder of part files.
    ingest.run(f"{tables}/{{log_drops.parquet}}")
    return ingest


def ingest_incremental(spark: SparkSession, tables: str) -> DataFrame:
    return _ingest(spark, tables).added_rows()


def stream_conversion_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return _ingest(spark, tables).ledger()


def merge_dim_tournament(spark: SparkSession, tables: str) -> DataFrame:
    return _ingest(spark, tables).dim_tournament()


def merge_dim_hand(spark: SparkSession, tables: str) -> DataFrame:
    return _ingest(spark, tables).dim_hand()


def merge_dim_final_rank(spark: SparkSession, tables: str) -> DataFrame:
    return _ingest(spark, tables).dim_final_rank()


def append_fact_incremental(spark: SparkSession, tables: str) -> DataFrame:
    return _ingest(spark, tables).fact()


def ingest_dim_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the dimensions of a finished ingest; one row per dimension with its
    size and the rows in which it differs from its parts."""
    return _ingest(spark, tables).compact_dimensions()


def extend_shared_release(spark: SparkSession, tables: str) -> DataFrame:
    """Release the existing table, ingest the deliveries and extend the release by
    them; returns the released fact."""
    ingest = IncrementalIngest(spark, _player_hands(spark, tables), work_dir(spark, "ingest"))
    release = SharedRelease(ingest, work_dir(spark, "release"), SALT)
    ingest.initialize()
    release.extend()
    ingest.run(f"{tables}/{{log_drops.parquet}}")
    release.extend()
    return release.table("fact_player_action")
