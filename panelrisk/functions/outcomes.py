"""Classification metrics as expressions over the four cells of a confusion matrix."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

LABELS = (0, 1)

# Maps each count column to its (label, prediction) pair.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# When the denominator is zero, precision, recall and F1 are 0 and the other rates are null.
# hard_auc is the ROC AUC of the 0/1 predictions, which is the mean of the two per-class recalls.
METRIC_FORMULAS = {
    "rows": "{tp} + {fp} + {fn} + {tn}",
    "support": "{tp} + {fn}",
    "precision": "coalesce(try_divide({tp}, {tp} + {fp}), 0)",
    "recall": "coalesce(try_divide({tp}, {tp} + {fn}), 0)",
    "f1": "coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0)",
    "fpr": "try_divide({fp}, {fp} + {tn})",
    "accuracy": "try_divide({tp} + {tn}, {tp} + {fp} + {fn} + {tn})",
    "hard_auc": "(try_divide({tp}, {tp} + {fn}) + try_divide({tn}, {tn} + {fp})) / 2",
}


def compute_metric(name: str, pos_label: int = 1) -> Column:
    """Evaluate one of ``METRIC_FORMULAS`` on the count columns, with ``pos_label`` as positive."""
    columns = (
        list(CONFUSION_MATRIX_CELLS)
        if pos_label == 1
        else list(reversed(CONFUSION_MATRIX_CELLS))
    )
    return expr(
        METRIC_FORMULAS[name].format(**dict(zip(CONFUSION_MATRIX_CELLS, columns)))
    )
