"""Table and column names for the fleet data, and per-run configuration."""

from dataclasses import dataclass
from typing import NamedTuple

# The four indicator workbooks: trucks, loaders, drills and support equipment.
UNIVERSES = ("caminhao", "carga", "perfuracao", "infra")

# Maps each of the five operational exports to its driver, the only field that the compact models use.
DRIVER_FIELDS = {
    "ams_counter": "imaindi383",
    "ams_calendar": "imaindi265",
    "amc_notifications": "imaindi189",
    "apr_activities": "imaindi63",
    "backlog_orders": "imaindi37",
}
SOURCES = tuple(DRIVER_FIELDS)

# Standard export columns. Order, point and equipment numbers are integers; all other columns are strings.
INTEGER_FIELDS = ("point", "equnr", "aufnr", "qmnum", "aufpl")
TEXT_FIELDS = (
    "tplnr",
    "calmonth",
    "equipamento",
    "grupo",
    "idate",
    "pyear",
    "readg",
    "imaindi383",
    "imaindi384",
    "imaindi385",
    "utilizacao",
    "rotacao",
    "recdu",
    "mdtxt",
    "amsyear",
    "amsmon",
    "amsweek",
    "amsday_date",
    "amscalc",
    "itosmpt",
    "iteosmpt",
    "imaindi265",
    "imaindi292",
    "imaindi370",
    "imaindi378",
    "imaindi382",
    "data_realizacao",
    "amcyear",
    "amcmon",
    "qmart",
    "strmn",
    "ltrmn",
    "amccalc",
    "amccalc_na",
    "imaindi189",
    "imaindi189_actual",
    "imaindi189_actual_na",
    "imaindi190",
    "qmtxt",
    "aplzl",
    "vornr",
    "fsavd",
    "wwsdt",
    "wwfdt",
    "imaindi63",
    "imaindi64",
    "imaindi65",
    "hh_meta",
    "arbeh",
    "arbpl",
    "mandt",
    "priok",
    "data_criacao",
    "data_vencimento_new",
    "data_revisao",
    "dias_para_venc_new",
    "venc_new",
    "imaindi37",
    "imaindi38",
    "imaindi266",
    "imaindi354",
    "imaindi381",
    "imaindi389",
    "imaindi390",
    "imaindi401",
    "ktext",
)

# The indicators to forecast: availability, mean hours between failures, between stops and to repair,
# and the number of corrective jobs. Focus responses are listed in priority order.
RESPONSES = ("df_real", "mtbf_real", "mtbs_real", "mttr", "nic_vmina")
FOCUS_RESPONSES = ("mtbf_real", "df_real")

# The measures of an indicator sheet, in sheet order; `_real` is the actual, `_meta` the planning target.
MEASURES = (
    "df_real",
    "df_meta",
    "mtbf_real",
    "mtbf_meta",
    "mtbs_real",
    "mtbs_meta",
    "mttr",
    "mttr_meta",
    "nic_vmina",
    "nic_meta",
    "uf_real",
    "uf_meta",
    "ro_real",
    "ro_meta",
    "ht_real",
    "ht_meta",
    "hm_real",
    "hm_meta",
    "hmc_real",
    "hmc_meta",
    "ho",
    "hac",
    "mps",
    "mpns",
)

MODELS = ("elastic_net", "random_forest", "boosted_trees")
BASELINE = "baseline_t1"

# Sentinel for no depth limit; no tree can reach it.
UNLIMITED_DEPTH = 2**31 - 1


class DataValidationError(ValueError):
    """Raised when a job's input is invalid. Includes the source and a suggested remedy."""

    def __init__(self, problem: str, *, source: str, remedy: str, path: str = ""):
        location = f"{source} ({path})" if path else source
        super().__init__(f"{location}: {problem}. Remedy: {remedy}.")
        self.source = source
        self.path = path
        self.remedy = remedy


class Candidate(NamedTuple):
    """A model family with one hyperparameter combination."""

    model: str
    alpha: float | None = None
    l1_ratio: float | None = None
    n_trees: int | None = None
    max_depth: int | None = None


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. The defaults match the monthly production run."""

    # Column screening. Names are compared in lower case and without underscores.
    structural_names: tuple[str, ...] = (
        "grupo",
        "equipamento",
        "tplnr",
        "mes",
        "anomes",
        "amsmon",
    )
    structural_words: tuple[str, ...] = (
        "primarykeyjoin",
        "eventdate",
        "datacriacao",
        "dataevento",
        "dataprevista",
        "dataexecucao",
        "year",
        "month",
        "week",
        "day",
    )
    later_words: tuple[str, ...] = (
        "future",
        "posterior",
        "dataconclusao",
        "datarealizacao",
    )
    identifier_names: tuple[str, ...] = (
        "aufnr",
        "qmnum",
        "aufpl",
        "aplzl",
        "vornr",
        "qmart",
        "point",
        "equnr",
    )
    max_categories: int = 20

    # Exact names of columns that are unavailable at forecast time, or are treated as numeric regardless of sparsity.
    later_fields: tuple[str, ...] = ()
    numeric_fields: tuple[str, ...] = ()

    # Lag features and the train/holdout split.
    max_lag: int = 6
    min_coverage: float = 0.5
    holdout_months: int = 3
    min_train_months: int = 3
    min_train_rows: int = 30
    min_holdout_rows: int = 10

    # Hyperparameter tuning. Ties go to the earlier candidate; `untuned` is the fallback when there are too few folds.
    grid: tuple[Candidate, ...] = (
        Candidate("elastic_net", alpha=0.1, l1_ratio=0.2),
        Candidate("elastic_net", alpha=0.1, l1_ratio=0.8),
        Candidate("elastic_net", alpha=1.0, l1_ratio=0.2),
        Candidate("elastic_net", alpha=1.0, l1_ratio=0.8),
        Candidate("random_forest", n_trees=50, max_depth=5),
        Candidate("random_forest", n_trees=50, max_depth=UNLIMITED_DEPTH),
        Candidate("boosted_trees", n_trees=100, max_depth=5),
        Candidate("boosted_trees", n_trees=100, max_depth=UNLIMITED_DEPTH),
    )
    untuned: tuple[Candidate, ...] = (
        Candidate("elastic_net", alpha=1.0, l1_ratio=0.5),
        Candidate("random_forest", n_trees=100, max_depth=UNLIMITED_DEPTH),
        Candidate("boosted_trees", n_trees=100, max_depth=6),
    )
    learning_rate: float = 0.3
    seed: int = 42

    # Model acceptance criteria.
    min_baseline_improvement: float = 0.0
    min_r2: float = 0.0
    max_mape: float = 100.0
    max_metric_cv: float = 1.0
    max_vif: float = 10.0
    algebraic_relations: tuple[str, ...] = ()

    # Monthly run. `export_models` lists model families, or is ("recommended",). Groups are derived from the paths
    # unless the group map or the sources' own groups are used; if both are enabled, they must agree.
    override_audit: bool = False
    use_group_map: bool = False
    use_own_groups: bool = False
    use_feature_specs: bool = False
    export_models: tuple[str, ...] = MODELS

    def __post_init__(self):
        if self.max_lag < 0:
            raise ValueError(f"max_lag must not be negative, got {self.max_lag}")
        if min(self.holdout_months, self.min_train_months) < 1:
            raise ValueError("holdout_months and min_train_months must be at least 1")
        if not 0 <= self.min_coverage <= 1:
            raise ValueError(
                f"min_coverage must lie between 0 and 1, got {self.min_coverage}"
            )
        if unknown := set(self.export_models) - {*MODELS, "recommended"}:
            raise ValueError(f"cannot export unknown models {sorted(unknown)}")
        for candidate in self.grid + self.untuned:
            if candidate.model not in MODELS:
                raise ValueError(f"unknown model in {candidate}")
            if candidate.model == "elastic_net" and not (
                candidate.alpha > 0 and 0 <= candidate.l1_ratio < 1
            ):
                raise ValueError(
                    f"{candidate} has no unique optimum; use alpha > 0 and 0 <= l1_ratio < 1"
                )
            if candidate.model != "elastic_net" and (
                candidate.n_trees < 1 or candidate.max_depth < 0
            ):
                raise ValueError(
                    f"{candidate} needs at least one tree, and a depth that is not negative"
                )
