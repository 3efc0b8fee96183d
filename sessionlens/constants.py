"""Fixed values of the log and session model."""

# Tracked page categories, in the order of the session counters.
TRACKED_PAGES = (
    "inbox", "mymedia", "conversaciones", "activities", "home", "friends",
    "info", "media", "upload", "avatar", "publish", "help",
)

# Path roots that are never pageviews (cluster page rule).
EXCLUDED_ROOTS = (
    "static", "healthcheck", "favicon.ico", "ga", "facebook", "twitter", "proxy",
    "apple-touch-icon-57x57.png", "apple-touch-icon-72x72.png",
    "apple-touch-icon-114x114.png", "apple-touch-icon-144x144.png",
)

# The local page rule excludes the same roots except healthcheck.
LOCAL_EXCLUDED_ROOTS = tuple(r for r in EXCLUDED_ROOTS if r != "healthcheck")

# Subscriber id given to requests that carry no identity.
UNKNOWN_USER = "88"

# Idle seconds after which a new session starts (a gap must exceed it).
DEFAULT_TIMEOUT_S = 1800

# Window of the stitching jobs, in seconds (10 hours).
DEFAULT_STITCH_GAP_S = 36000

# Page counter columns of a session row.
PAGE_COLUMNS = tuple(f"pv_{p}" for p in TRACKED_PAGES)

# Columns of a stored session row (cluster layout plus its partition keys).
SESSION_COLUMNS = (
    "user_id", "session_start", "duration_s", "bytes", "pageviews", "landing_page",
    *PAGE_COLUMNS, "user_agent", "ip",
)

# Columns of a parsed request.
REQUEST_COLUMNS = ("user_id", "ts", "status", "bytes", "ip", "user_agent", "path")

# Month abbreviations of the access-log clock, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
