"""Conversions for code host streams: users, repositories, branches, commits and pull requests."""

from pyspark.sql import DataFrame

from shiptally.operators.fanout import FanOut
from shiptally.plans.sync import catalog
from shiptally.plans.sync.changes import merge_with_changelog
from shiptally.plans.sync.conversion import Conversion, build_category_enum
from shiptally.plans.sync.lookups import Lookup
from shiptally.sources import Export, Store
from shiptally.sources.layout import REPOSITORY_OWNERS_SCHEMA
from shiptally.sources.tables import Partitioning

OWNERS_TABLE = "sync_repository_owners"

# Parses `repository` as organization/name. `organization` is null for any other format.
REPOSITORY_NAME_PARTS = {
    "organization": r"nullif(regexp_extract(repository, r'^([^/]+)/[^/]+\z'), '')",
    "repo": "substring_index(repository, '/', -1)",
}
HAS_REPOSITORY_SQL = "organization IS NOT NULL"
REPOSITORY_PATH = ("source", "organization", "repo")


def upsert_repository_owners(store: Store, export: Export) -> None:
    """Upsert the export's repository owner mappings into the store.

    A mapping persists until a later one for the same record replaces it, so an export may omit
    existing mappings or the entire table.
    """
    empty_df = store.described(REPOSITORY_OWNERS_SCHEMA).rows()
    owners_df = (
        export.table(OWNERS_TABLE)
        if export.folder.exists(f"{OWNERS_TABLE}.parquet")
        else empty_df
    )
    if store.has_written(OWNERS_TABLE):
        owners_df = owners_df.subtract(
            store.read(OWNERS_TABLE).select(owners_df.columns)
        )
        if owners_df.isEmpty():
            return
    with store.commit() as commit:
        keys_df = owners_df.select("stream", "record_id")
        partitioning = Partitioning(["record_id"])
        merge_with_changelog(
            commit, OWNERS_TABLE, keys_df, lambda *_: owners_df, partitioning
        )


def resolve_repository_ids(store: Store) -> DataFrame:
    """Return each synced repository record with its canonical id, or null if it has no owner."""
    return store.read(REPOSITORIES.table).selectExpr(
        "stream",
        "id AS record_id",
        "name",
        "IF(is_placed, unit.id, NULL) AS repository_id",
    )


def _build_repository_conversion() -> Conversion:
    """Build the repository conversion, looking up owners because records do not include them.

    A repository without an owner mapping has no parent organization.
    """
    fanout = FanOut("connection")
    organization_id = fanout.only_if("is_placed").stub(
        "vcs_Organization", "source", "organization"
    )
    key = {
        "organization_id": f"IF(is_placed, {organization_id}, NULL)",
        "uid": "IF(is_placed, repo, concat(source, ':', id))",
    }
    repository_id = fanout.put(
        "vcs_Repository", key, name="name", updated_at="modified_at"
    )
    owner_aggs = {"organization": "max(organization)", "repo": "max(repository)"}
    owner_lookup = Lookup(
        OWNERS_TABLE,
        "id",
        "record_id",
        owner_aggs,
        ["organization", "repository"],
        ["stream"],
    )
    derived_columns = {"is_placed": "(organization != '' AND repo != '') IS TRUE"}
    return Conversion(
        "repositories",
        catalog.REPOSITORIES,
        fanout,
        repository_id,
        lookups=[owner_lookup],
        derived=derived_columns,
    )


def _build_user_conversion() -> Conversion:
    fanout = FanOut("connection", when="login != ''")
    user_id = fanout.put(
        "vcs_User",
        fanout.key("vcs_User", "source", "login"),
        url="html_url",
        type=build_category_enum("type", "User", "Bot", "Organization"),
    )
    return Conversion("collaborators", catalog.COLLABORATORS, fanout, user_id)


def _build_membership_conversion() -> Conversion:
    """Build the membership conversion.

    Records without a user or repository are skipped rather than quarantined.
    """
    fanout = FanOut("connection")
    is_member = f"login != '' AND {HAS_REPOSITORY_SQL}"
    member_fanout = fanout.only_if(is_member)
    organization_id = member_fanout.stub("vcs_Organization", "source", "organization")
    membership_id = member_fanout.link(
        "vcs_Membership",
        organization_id,
        member_fanout.stub("vcs_User", "source", "login"),
    )
    target_id = f"IF({is_member}, {membership_id}, string(line_id))"
    return Conversion(
        "memberships", catalog.COLLABORATORS, fanout, target_id, REPOSITORY_NAME_PARTS
    )


def _build_branch_conversion() -> Conversion:
    fanout = FanOut("connection", when=f"({HAS_REPOSITORY_SQL} AND name != '')")
    key = fanout.key("vcs_Branch", *REPOSITORY_PATH, "name")
    branch_id = fanout.put("vcs_Branch", key, name="name")
    commit_fanout = fanout.only_if("commit_sha != ''")
    head_commit_id = commit_fanout.touch(
        "vcs_Commit", repository_id=key["repository_id"], uid="commit_sha"
    )
    commit_fanout.link("vcs_BranchCommitAssociation", head_commit_id, branch_id)
    return Conversion(
        "branches", catalog.BRANCHES, fanout, branch_id, REPOSITORY_NAME_PARTS
    )


def _build_commit_conversion() -> Conversion:
    fanout = FanOut("connection", when="(org != '' AND repo != '' AND oid != '')")
    key = fanout.key("vcs_Commit", "source", "org", "repo", "oid")
    commit_id = fanout.put(
        "vcs_Commit", key, sha="oid", message="message", created_at="committed_at"
    )
    return Conversion("commits", catalog.COMMITS, fanout, commit_id)


def _build_pull_request_conversion() -> Conversion:
    fanout = FanOut("connection", when=HAS_REPOSITORY_SQL)
    pull_request_id = fanout.put(
        "vcs_PullRequest",
        fanout.key("vcs_PullRequest", *REPOSITORY_PATH, "CAST(id AS STRING)"),
        title="title",
        state=build_category_enum("state", "Open", "Merged", "Closed"),
        updated_at="updated_at",
    )
    return Conversion(
        "pull_requests",
        catalog.PULL_REQUESTS,
        fanout,
        pull_request_id,
        REPOSITORY_NAME_PARTS,
    )


def _build_label_conversion() -> Conversion:
    fanout = FanOut("connection", when="name != ''")
    return Conversion(
        "labels", catalog.LABELS, fanout, fanout.put("vcs_Label", {"name": "name"})
    )


REPOSITORIES = _build_repository_conversion()
USERS = _build_user_conversion()
COMMITS = _build_commit_conversion()
CONVERSIONS = (
    REPOSITORIES,
    USERS,
    _build_membership_conversion(),
    _build_branch_conversion(),
    COMMITS,
    _build_pull_request_conversion(),
    _build_label_conversion(),
)
