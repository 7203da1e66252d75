"""DDL schemas for all input and stored tables. Timestamps are UTC, except bar times, which are exchange-local."""

_OHLC_FIELDS = "open double, high double, low double, close double"
_PAIR_METADATA_FIELDS = "from_symbol string, to_symbol string, frequency string"
_RESPONSE_FIELDS = "fetched_at timestamp_ntz, http_status int, payload string"
_ESTIMATE_FIELDS = (
    "phi double, theta double, sigma2 double, next_mean double, next_var double"
)
_MODEL_ORDER_FIELDS = "arima_order array<int>, seasonal_order array<int>"

DAILY_PAYLOADS = (
    f"payload_id bigint, from_symbol string, to_symbol string, {_RESPONSE_FIELDS}"
)
INTRADAY_PAYLOADS = (
    f"payload_id bigint, symbol string, bar_interval string, {_RESPONSE_FIELDS}"
)
REJECTED_RESPONSES = f"feed string, payload_id bigint, instrument string, {_RESPONSE_FIELDS}, reason string, found_keys array<string>"
PROCESSED_RESPONSES = "payload_id bigint, fetched_at timestamp_ntz"

RAW_DAILY = f"pair string, ingest_date string, date string, {_OHLC_FIELDS}, {_PAIR_METADATA_FIELDS}, market string"
SNAPSHOTS = f"{RAW_DAILY}, fetched_at timestamp_ntz, payload_id bigint"
CURRENT_BARS = f"pair string, date date, {_OHLC_FIELDS}, {_PAIR_METADATA_FIELDS}, ingest_date string"
REJECTED_BARS = f"pair string, date_text string, ingest_date string, {_OHLC_FIELDS}, reason string, has_valid_copy boolean"
BAR_REVISIONS = f"pair string, date date, revision int, {_OHLC_FIELDS}, valid_from string, valid_to string, snapshots bigint"
FEATURES = (
    f"{CURRENT_BARS}, prev_close double, log_return double, gap_days int, range double, body double, "
    "target_return_1d double"
)
FEATURE_CHANGES = (
    "pair string, date date, change string, old_close double, close double, log_return double, gap_days int, "
    "target_return_1d double"
)
DAILY_CLOSES = "pair string, date date, close double"

RAW_INTRADAY = f"symbol string, timestamp string, {_OHLC_FIELDS}, volume bigint"
INTRADAY_FEATURES = (
    "symbol string, bar_time timestamp_ntz, close double, volume bigint, prev_close double, log_return double, "
    "gap_minutes bigint, range double, body double, target_return double"
)
SEASONAL_MODELS = (
    "symbol string, n_returns bigint, phi double, theta double, seasonal_phi double, seasonal_theta double, "
    f"sigma2 double, forecast array<double>, effects array<double>, {_MODEL_ORDER_FIELDS}, trained_at timestamp_ntz"
)

MODEL_VERSIONS = (
    f"pair string, version bigint, model string, train_years int, {_MODEL_ORDER_FIELDS}, trained_at timestamp_ntz, "
    f"train_end date, {_ESTIMATE_FIELDS}"
)
MODELS = f"{MODEL_VERSIONS}, status string, n_returns bigint, loglik double"
MODEL_METADATA = (
    "pair string, version bigint, version_label string, versions bigint, next_version bigint, model string, "
    f"train_years int, {_MODEL_ORDER_FIELDS}, trained_at timestamp_ntz, train_end date, {_ESTIMATE_FIELDS}"
)
MODEL_STATES = (
    "pair string, version bigint, new_returns bigint, state_date date, next_mean double, next_var double, "
    "model_mae double, naive_mae double"
)
BACKTEST_RUNS = (
    "backtest_id bigint, model string, pair string, model_version bigint, backtest_days int, "
    "metrics struct<mae: double, rmse: double, mape: double, observations: bigint>, run_timestamp timestamp_ntz"
)
HOLDOUT_FITS = f"pair string, n_train bigint, {_ESTIMATE_FIELDS}, loglik double, test array<double>"
BLOCKED_PAIRS = "pair string, model string, reason string, last_tested timestamp_ntz"
MODEL_SELECTIONS = (
    "selection_id bigint, pair string, selected_model string, metric string, metric_value double, "
    "model_path string, selected_at timestamp_ntz"
)
SELECTIONS = f"{MODEL_SELECTIONS}, model_version bigint"
FORECASTS = (
    "model string, pair string, run_date date, step bigint, mean double, lower double, upper double, "
    "run_timestamp timestamp_ntz"
)
REPORTS = (
    "pair string, source string, date date, run_id timestamp_ntz, winner string, value double, lower double, "
    "upper double"
)
MISSING_FORECASTS = "pair string, run_date date, model string"
LEARNED_SCORES = "model string, metric string, value double, baseline double, model_path string, run_timestamp timestamp_ntz"

# Tables for the intraday run and for replays of past daily runs.
INTRADAY_ORIGINS = (
    "symbol string, last_bar timestamp_ntz, last_close double, n_returns bigint"
)
INTRADAY_BACKTESTS, INTRADAY_SELECTIONS, INTRADAY_FORECASTS = (
    ddl.replace("pair string", "symbol string")
    for ddl in (BACKTEST_RUNS, MODEL_SELECTIONS, FORECASTS)
)
REPLAYED_RUNS = (
    "pair string, ingest_date string, feature_rows bigint, last_date date, last_close double, status string, "
    f"n_returns bigint, {_ESTIMATE_FIELDS}, loglik double, naive_mae double, sarima_mae double, winner string"
)
REPLAYED_FORECASTS = "pair string, ingest_date string, model string, step bigint, mean double, lower double, upper double"

# Tables maintained by streaming jobs.
INTRADAY_HISTORY = (
    f"symbol string, bar_interval string, timestamp string, {_OHLC_FIELDS}, volume bigint, payload_id bigint, "
    "fetched_at timestamp_ntz"
)
FETCH_HEALTH = "feed string, hour_start timestamp_ntz, responses bigint, accepted bigint, http_errors bigint, bad_bodies bigint"
CURRENT_INTRADAY_BARS = f"symbol string, bar_time timestamp_ntz, {_OHLC_FIELDS}, volume bigint, hour_start timestamp_ntz"
HOURLY_BARS = f"symbol string, hour_start timestamp_ntz, {_OHLC_FIELDS}, volume bigint, bars bigint"
DAILY_SESSIONS = "symbol string, day date, first_bar timestamp_ntz, last_bar timestamp_ntz, bars bigint"
MONTHLY_ERRORS = (
    "pair string, month date, observations bigint, mae double, rmse double, mape double"
)
LIVE_WINNERS = "pair string, selected_model string, metric_value double, backtest_id bigint, scored_at timestamp_ntz"
BAND_BREACHES = "pair string, run_date date, step bigint, target_date date, actual double, lower double, upper double, side string"
TRACKED_MODELS = (
    f"pair string, version bigint, train_end date, {_ESTIMATE_FIELDS}, trained_mean double, trained_var double, "
    "state_date date, settled bigint, missed double, moved double, squares double, recent array<double>"
)
REFITS = f"{MODELS}, reason string, new_returns bigint, model_mae double, naive_mae double, variance_ratio double"

INPUTS = {
    "daily_payloads": DAILY_PAYLOADS,
    "intraday_payloads": INTRADAY_PAYLOADS,
    "raw_daily": RAW_DAILY,
    "raw_intraday": RAW_INTRADAY,
    "daily_closes": DAILY_CLOSES,
    "model_versions": MODEL_VERSIONS,
    "backtest_runs": BACKTEST_RUNS,
    "model_selections": MODEL_SELECTIONS,
    "stored_forecasts": FORECASTS,
}
