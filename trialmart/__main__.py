import sys

from trialmart.cli import main

sys.exit(main())
