"""Jobs that span multiple blockchains."""
