"""``python -m meterlens <job> ...`` runs a batch job; see ``meterlens.plans.jobs``."""

import sys

from meterlens.plans.jobs import main

sys.exit(main())
