"""Ordinary least squares on categorical blocks and the state of play.

The design has one indicator per level of each categorical block (batting
team, bowling team, optionally venue) plus the numeric inputs. All rows that
share their categorical values share their indicators, so the normal
equations only need, per combination of categories, the sums of the weights,
of the numerics, of their cross products and of their products with the
label. One grouped aggregate yields those sums (at most 64 rows for the two
team blocks); the executors do all the row work and the driver solves a
system with one unknown per term.

Keeping every level of a team block next to an intercept makes the design
rank-deficient: coefficients are not unique, fitted values are. Team blocks
therefore drop their first level as the reference, which gives the same
fitted values whenever every team appears in both roles in training. Any
remaining deficiency is resolved by the minimum-norm solution.

The fitted model is plain numbers, so its prediction is a native expression
(a ``CASE`` per block plus a dot product) that runs inside whole-stage code
generation, in batch and streaming plans alike.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast import config


@dataclass(frozen=True)
class Block:
    """A categorical input encoded as indicators.

    ``drop_first`` makes the first level the reference (effect 0).
    ``unknown_is_null`` makes a value outside ``levels`` give a null
    prediction; otherwise it contributes nothing (all indicators 0).
    """

    column: str
    levels: tuple[str, ...]
    drop_first: bool = True
    unknown_is_null: bool = True

    @property
    def free_levels(self) -> tuple[str, ...]:
        return self.levels[1:] if self.drop_first else self.levels


def team_blocks(teams=config.REGULAR_TEAMS) -> tuple[Block, Block]:
    """Batting and bowling indicator blocks over the team vocabulary."""
    return (Block("bat_team", tuple(teams)), Block("bowl_team", tuple(teams)))


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def sql_double(x: float) -> str:
    """A double literal that reads back as exactly ``x``."""
    return f"{float(x)!r}D"


def sql_string(text: str) -> str:
    """A SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_column(name: str) -> str:
    """A quoted SQL column reference."""
    return "`" + name.replace("`", "``") + "`"


def cell_statistics(df: DataFrame, blocks, numeric=config.NUMERIC_FEATURES,
                    label: str = config.LABEL, weight: Column | str | None = None,
                    group: str | tuple[str, ...] | None = None) -> DataFrame:
    """Weighted sums per combination of block values (and ``group``).

    This is the fit's only pass over the data. Rows with a null label or
    numeric input must be removed beforehand.
    """
    if weight is not None and not isinstance(weight, str):
        df = df.withColumn("_weight", weight)
        weight = "_weight"
    # The aggregates are written as SQL text: one parse per expression
    # instead of one round trip to the JVM per operator.
    w = "1.0D" if weight is None else f"CAST({sql_column(weight)} AS DOUBLE)"
    z = [f"CAST({sql_column(c)} AS DOUBLE)" for c in numeric]
    y = f"CAST({sql_column(label)} AS DOUBLE)"
    texts = [f"sum({w}) AS n", "count(1) AS rows"]
    texts += [f"sum({w} * {z[i]}) AS s{i}" for i in range(len(z))]
    texts += [f"sum({w} * {z[i]} * {z[j]}) AS q{i}_{j}" for i, j in _pairs(len(z))]
    texts += [f"sum({w} * {z[i]} * {y}) AS t{i}" for i in range(len(z))]
    texts += [f"sum({w} * {y}) AS u", f"sum({w} * {y} * {y}) AS v"]
    keys = [group] if isinstance(group, str) else list(group or ())
    keys += [b.column for b in blocks]
    return df.groupBy(*keys).agg(*[F.expr(t) for t in texts])


@dataclass
class NormalEquations:
    """Raw weighted moments of the design, summed over cells."""

    blocks: tuple[Block, ...]
    numeric: tuple[str, ...]
    n: float = 0.0
    rows: int = 0
    sx: np.ndarray = field(default=None)
    sxx: np.ndarray = field(default=None)
    sxy: np.ndarray = field(default=None)
    sy: float = 0.0
    syy: float = 0.0

    def __post_init__(self):
        if self.sx is None:
            p = self.dim
            self.sx = np.zeros(p)
            self.sxx = np.zeros((p, p))
            self.sxy = np.zeros(p)
        self._index = []
        offset = 0
        for b in self.blocks:
            self._index.append(({lv: offset + i for i, lv in enumerate(b.free_levels)}, set(b.levels)))
            offset += len(b.free_levels)
        self._m = offset

    @property
    def dim(self) -> int:
        return sum(len(b.free_levels) for b in self.blocks) + len(self.numeric)

    def add_cell(self, row) -> None:
        """Add one row of ``cell_statistics``."""
        k = len(self.numeric)
        m = self._m
        a = np.zeros(m)
        for b, (index, allowed) in zip(self.blocks, self._index):
            value = row[b.column]
            if b.unknown_is_null and value not in allowed:
                raise ValueError(f"{b.column} value outside the vocabulary: {value!r}")
            if value in index:
                a[index[value]] = 1.0
        n = float(row["n"])
        s = np.array([float(row[f"s{i}"]) for i in range(k)])
        q = np.zeros((k, k))
        for i, j in _pairs(k):
            q[i, j] = q[j, i] = float(row[f"q{i}_{j}"])
        t = np.array([float(row[f"t{i}"]) for i in range(k)])
        u = float(row["u"])
        self.n += n
        self.rows += int(row["rows"])
        self.sx[:m] += n * a
        self.sx[m:] += s
        self.sxx[:m, :m] += n * np.outer(a, a)
        self.sxx[:m, m:] += np.outer(a, s)
        self.sxx[m:, :m] += np.outer(s, a)
        self.sxx[m:, m:] += q
        self.sxy[:m] += u * a
        self.sxy[m:] += t
        self.sy += u
        self.syy += float(row["v"])

    def __iadd__(self, other: "NormalEquations") -> "NormalEquations":
        self.n += other.n
        self.rows += other.rows
        self.sx = self.sx + other.sx
        self.sxx = self.sxx + other.sxx
        self.sxy = self.sxy + other.sxy
        self.sy += other.sy
        self.syy += other.syy
        return self

    def centered(self):
        mean_x = self.sx / self.n
        mean_y = self.sy / self.n
        cov = self.sxx / self.n - np.outer(mean_x, mean_x)
        cross = self.sxy / self.n - mean_x * mean_y
        return cov, cross, mean_x, mean_y

    def rank(self) -> int:
        cov = self.centered()[0]
        return int(np.linalg.matrix_rank(cov, tol=1e-10 * max(1.0, float(np.abs(cov).max()))))

    def solve(self, require_full_rank: bool = False) -> "LinearScoreModel":
        """Least squares with intercept; minimum-norm slopes if deficient."""
        if self.n <= 0:
            raise ValueError("no training rows")
        cov, cross, mean_x, mean_y = self.centered()
        if require_full_rank and self.rank() < self.dim:
            raise ValueError("the design is rank-deficient: a level is missing from training")
        beta, *_ = np.linalg.lstsq(cov, cross, rcond=1e-10)
        intercept = mean_y - float(mean_x @ beta)
        effects = []
        offset = 0
        for b in self.blocks:
            free = beta[offset: offset + len(b.free_levels)]
            offset += len(b.free_levels)
            eff = ([0.0] if b.drop_first else []) + [float(x) for x in free]
            effects.append(tuple(eff))
        slopes = tuple(float(x) for x in beta[offset:])
        return LinearScoreModel(tuple(self.blocks), tuple(self.numeric), float(intercept),
                                tuple(effects), slopes, train_rows=self.rows)


    def explained(self) -> list[Column]:
        """``baseline``, the mean label, and what each input adds to it, as ``<input>_effect``.

        An input's effect is its part of the prediction less the mean of that
        part over the training rows, so it is the same whichever level of a
        block is the reference.
        """
        model, means = self.solve(), self.sx / self.n
        found = [F.lit(float(self.sy / self.n)).alias("baseline")]
        for b, effects, (index, _) in zip(model.blocks, model.effects, self._index):
            mean = sum(means[index[level]] * e for level, e in zip(b.levels, effects) if level in index)
            part = F.element_at(F.create_map(*[F.lit(x) for level, e in zip(b.levels, effects) for x in (level, float(e - mean))]), F.col(b.column))
            found.append(part.alias(f"{b.column}_effect"))
        return found + [(F.lit(slope) * (F.col(name).cast("double") - F.lit(float(mean)))).alias(f"{name}_effect")
                        for name, slope, mean in zip(model.numeric, model.slopes, means[self._m:])]


@dataclass(frozen=True)
class LinearScoreModel:
    """Fitted least squares: intercept, per-level effects and numeric slopes."""

    blocks: tuple[Block, ...]
    numeric: tuple[str, ...]
    intercept: float
    effects: tuple[tuple[float, ...], ...]
    slopes: tuple[float, ...]
    train_rows: int = 0

    def prediction_sql(self, columns: dict[str, str] | None = None) -> str:
        """The fitted value as SQL text over the named input columns.

        ``columns`` renames inputs, e.g. ``{"runs": "runs_so_far"}``. A value
        outside a team vocabulary gives null.
        """
        columns = columns or {}
        terms = [sql_double(self.intercept)]
        for b, eff in zip(self.blocks, self.effects):
            src = sql_column(columns.get(b.column, b.column))
            whens = " ".join(f"WHEN {sql_string(level)} THEN {sql_double(e)}"
                             for level, e in zip(b.levels, eff))
            other = "" if b.unknown_is_null else " ELSE 0.0D"
            terms.append(f"(CASE {src} {whens}{other} END)" if whens else
                         ("NULL" if b.unknown_is_null else "0.0D"))
        for name, slope in zip(self.numeric, self.slopes):
            terms.append(f"{sql_double(slope)} * CAST({sql_column(columns.get(name, name))} AS DOUBLE)")
        return "(" + " + ".join(terms) + ")"

    def prediction(self, columns: dict[str, str] | None = None) -> Column:
        """The fitted value as a column expression (see ``prediction_sql``)."""
        return F.expr(self.prediction_sql(columns))

    def terms(self) -> list[tuple[str, float]]:
        """Identifiable coefficients; reference levels are left out."""
        out = [("intercept", self.intercept)]
        for b, eff in zip(self.blocks, self.effects):
            start = 1 if b.drop_first else 0
            out += [(f"{b.column}_{lv}", e) for lv, e in zip(b.levels[start:], eff[start:])]
        out += list(zip(self.numeric, self.slopes))
        return out

    def to_json(self) -> str:
        return json.dumps({
            "blocks": [[b.column, list(b.levels), b.drop_first, b.unknown_is_null] for b in self.blocks],
            "numeric": list(self.numeric), "intercept": self.intercept,
            "effects": [list(e) for e in self.effects], "slopes": list(self.slopes),
            "train_rows": self.train_rows,
        })

    @classmethod
    def from_json(cls, text: str) -> "LinearScoreModel":
        d = json.loads(text)
        blocks = tuple(Block(c, tuple(lv), bool(df), bool(un)) for c, lv, df, un in d["blocks"])
        return cls(blocks, tuple(d["numeric"]), d["intercept"],
                   tuple(tuple(e) for e in d["effects"]), tuple(d["slopes"]), d.get("train_rows", 0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a one-row table that any scoring job can load."""
        (spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1)
         .write.mode("overwrite").json(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScoreModel":
        rows = spark.read.schema("model string").json(path).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"expected one saved model at {path}")
        return cls.from_json(rows[0]["model"])


def equations(train: DataFrame, blocks=None, numeric=config.NUMERIC_FEATURES,
              label: str = config.LABEL, weight: Column | str | None = None) -> NormalEquations:
    """Normal equations of ``train`` from one grouped aggregate."""
    blocks = tuple(blocks or team_blocks())
    eq = NormalEquations(blocks, tuple(numeric))
    for row in cell_statistics(train, blocks, numeric, label, weight).collect():
        eq.add_cell(row)
    return eq


def fit_least_squares(train: DataFrame, blocks=None, numeric=config.NUMERIC_FEATURES,
                      label: str = config.LABEL, weight: Column | str | None = None,
                      require_full_rank: bool = False) -> LinearScoreModel:
    """Fit ordinary (or weighted) least squares with an intercept, no penalty."""
    return equations(train, blocks, numeric, label, weight).solve(require_full_rank)


def equations_per_group(train: DataFrame, group: str, blocks=None,
                        numeric=config.NUMERIC_FEATURES, label: str = config.LABEL) -> dict:
    """Normal equations per value of ``group``, all from one pass.

    Moments add, so callers can combine groups (for instance every season
    before a given one) without another pass over the data.
    """
    blocks = tuple(blocks or team_blocks())
    out: dict = {}
    for row in cell_statistics(train, blocks, numeric, label, group=group).collect():
        key = row[group]
        if key not in out:
            out[key] = NormalEquations(blocks, tuple(numeric))
        out[key].add_cell(row)
    return out
