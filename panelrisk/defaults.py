"""Default study settings. Operators accept them as parameters with these defaults."""

COPD = "Chronic obstructive pulmonary disease"

# The causes of death under study, spelt as in the mortality files.
CAUSES = (
    "Asthma",
    "Chronic respiratory diseases",
    COPD,
    "Stroke",
    "Cardiovascular diseases",
)

BOTH_SEXES = "Both"
SEXES = ("Male", "Female", BOTH_SEXES)

# Final source files have this suffix; drafts and backups in the same directory do not.
SOURCE_FILE_SUFFIX = ".CSV"

# The first and last labelled years. Mortality rates extend one year further.
FIRST_YEAR = 1980
LAST_YEAR = 2013

# The global random seed, the test set fraction, and the number of cross-validation folds.
SEED = 5043
TEST_FRACTION = 0.2
NUM_FOLDS = 10

# A score above this predicts label 1.
SCORE_THRESHOLD = 0.5
