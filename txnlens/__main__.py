import sys

from txnlens.plans.cli import main

sys.exit(main())
