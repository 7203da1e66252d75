"""Default settings for the forecasting jobs. Each can be overridden through an operator argument."""

# Key columns that identify daily and intraday series.
PAIR_KEYS = ("pair",)
SYMBOL_KEYS = ("symbol",)

PRICE_COLUMNS = ("open", "high", "low", "close")

# Candidate models. Ties are broken in favour of the first listed.
NAIVE = "NAIVE"
SARIMA = "SARIMA"
MODELS = (NAIVE, SARIMA)

# Orders of the daily model and the seasonal order of the intraday model.
ARIMA_ORDER = (1, 0, 1)
SEASONAL_ORDER = (0, 0, 0, 0)
INTRADAY_SEASONAL_ORDER = (1, 0, 1, 26)

# Windows and horizons for training, backtesting, forecasting and reporting.
TRAIN_YEARS = 5
MIN_TRAIN_RETURNS = 10
BACKTEST_DAYS = 180
NAIVE_HORIZON = 10
SARIMA_HORIZON = 14
BAND_ALPHA = 0.2
HISTORY_DAYS = 120

BACKTEST_MODES = ("replay", "holdout")
METRICS = ("mae", "rmse", "mape")
SELECTION_METRIC = "mae"

# The regular trading session, in minutes after midnight exchange time.
BAR_MINUTES = 15
SESSION_OPEN = 9 * 60 + 30
SESSION_CLOSE = 16 * 60
SESSION_BARS = (SESSION_CLOSE - SESSION_OPEN) // BAR_MINUTES
