"""Access policies applied as filters and column lists.

A policy grants roles read access to a mart.  A grant either shows every
row, no row, or the rows matching an OR of predicates, optionally with a
restricted column list.  Reading a mart without a grant is an error, which
is different from seeing zero rows.  The published extracts are filtered
copies; they are not a security boundary against anyone who can read the
underlying files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ["rh", "finance", "direction", "commercial", "marketing", "support", "stock"]


class AccessDenied(PermissionError):
    """Raised when a role reads a mart it holds no grant on."""


@dataclass(frozen=True)
class Grant:
    """Row predicates (OR-ed; none means every row) and an optional column list."""

    predicates: Sequence[str] = ()
    columns: Sequence[str] | None = None
    no_rows: bool = False

    def condition(self) -> Column | None:
        if self.no_rows:
            return F.lit(False)
        cond = None
        for p in self.predicates:
            cond = F.expr(p) if cond is None else cond | F.expr(p)
        return cond


ALL = Grant()
ZERO = Grant(no_rows=True)


@dataclass
class Policy:
    """Grants per role on one mart."""

    grants: Mapping[str, Grant] = field(default_factory=dict)

    def view(self, df: DataFrame, role: str) -> DataFrame:
        if role not in self.grants:
            raise AccessDenied(f"role {role} has no grant")
        g = self.grants[role]
        cond = g.condition()
        out = df if cond is None else df.where(F.coalesce(cond, F.lit(False)))
        return out.select(*g.columns) if g.columns else out


# Access matrix of the published marts.
POLICIES: dict[str, Policy] = {
    "customer_dimension": Policy({"rh": ZERO, "finance": ALL, "direction": ALL, "commercial": ALL}),
    "sales_fact": Policy({
        "rh": ZERO, "finance": ALL, "direction": ALL,
        "commercial": Grant(predicates=["statut <> 'ANNULEE'"]),
    }),
    "stg_suppliers": Policy({
        "rh": ZERO, "finance": ALL,
        "direction": Grant(columns=["fournisseur_id", "raison_sociale", "siren_normalise", "siren_valide"]),
    }),
    "ledger_fact": Policy({"rh": ZERO, "finance": ALL, "direction": ALL}),
    "invoice_reconciliation": Policy({"rh": ZERO, "finance": ALL, "direction": ALL}),
    "stg_contacts": Policy({"rh": ZERO, "marketing": ALL}),
    "send_fact": Policy({"rh": ZERO, "marketing": ALL}),
    "web_events_fact": Policy({"rh": ZERO, "marketing": ALL}),
    "campaign_performance": Policy({"rh": ZERO, "direction": ALL, "marketing": ALL}),
    "ticket_fact": Policy({"direction": ALL, "support": ALL}),
    "stock_article_dimension": Policy({"direction": ALL, "stock": ALL}),
    "stock_movement_fact": Policy({"direction": ALL, "stock": ALL}),
    "calendar_dimension": Policy({r: ALL for r in ["rh", "finance", "direction", "commercial", "marketing"]}),
    "budget_variance": Policy({r: ALL for r in ["finance", "direction", "commercial"]}),
    "monthly_cross_domain_summary": Policy({r: ALL for r in ["finance", "direction", "commercial", "marketing"]}),
    "quality_scorecard": Policy({r: ALL for r in ["finance", "direction", "commercial", "marketing"]}),
}


def role_view(mart: str, df: DataFrame, role: str, policies: Mapping[str, Policy] = POLICIES) -> DataFrame:
    """The rows and columns of ``mart`` that ``role`` may read."""
    return policies[mart].view(df, role)


def publish_extracts(mart: str, df: DataFrame, path: str, policies: Mapping[str, Policy] = POLICIES) -> dict[str, str]:
    """Write one filtered extract per granted role under ``path``."""
    out = {}
    for role in policies[mart].grants:
        target = f"{path.rstrip('/')}/{mart}/role={role}"
        policies[mart].view(df, role).write.parquet(target)
        out[role] = target
    return out


def published_extract(mart: str, df: DataFrame, role: str, store: str) -> DataFrame:
    """Publish the extracts of ``mart`` in ``store`` and open that of ``role``.

    The mart is computed once, and every granted role's extract is cut from
    the stored rows.  A role without a grant is refused before any work.
    """
    role_view(mart, df, role)
    df.write.parquet(f"{store}/rows")
    extracts = publish_extracts(mart, df.sparkSession.read.parquet(f"{store}/rows"), f"{store}/extracts")
    return df.sparkSession.read.parquet(extracts[role])


def access_audit(frames: Mapping[str, DataFrame], policies: Mapping[str, Policy] = POLICIES, roles: Sequence[str] = ROLES) -> DataFrame:
    """Visible row counts per (role, mart), or a denial.

    Each mart is scanned once, with one conditional count per granted role.
    """
    parts = []
    for mart, df in frames.items():
        pol = policies[mart]
        aggs, labels = [], []
        for role in roles:
            if role in pol.grants:
                cond = pol.grants[role].condition()
                aggs.append(F.count_if(F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)).alias(f"__{role}"))
            labels.append(role)
        counted = df.agg(*aggs) if aggs else None
        cols = []
        for role in labels:
            vis = F.col(f"__{role}") if role in pol.grants else F.lit(None).cast("bigint")
            cols += [F.lit(role), vis]
        base = counted if counted is not None else df.sparkSession.range(1)
        parts.append(
            base.select(F.stack(F.lit(len(labels)), *cols).alias("role", "lignes_visibles")).select(
                "role", F.lit(mart).alias("mart"), "lignes_visibles", F.col("lignes_visibles").isNull().alias("refuse")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
