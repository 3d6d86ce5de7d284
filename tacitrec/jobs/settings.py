"""Default model hyperparameters for the jobs."""

from tacitrec.operators.least_squares import AlsSettings
from tacitrec.operators.tuning import build_param_grid

VIDEO_MODEL = AlsSettings(rank=10, iterations=5, reg_param=0.01, alpha=1.0)
MUSIC_MODEL = AlsSettings(rank=10, iterations=5, reg_param=0.01, alpha=1.0)
CLIP_MODEL = AlsSettings(rank=10, iterations=10, reg_param=0.01, alpha=40.0)
WATCH_TIME_MODEL = AlsSettings(rank=10, iterations=10, reg_param=0.05, alpha=0.01)
LARGE_MODEL = AlsSettings(rank=50, iterations=10, reg_param=1.0, alpha=40.0)

VIDEO_GRID = build_param_grid(
    ranks=(10, 50), reg_params=(1.0, 0.0001), alphas=(1.0, 40.0), iterations=10
)
