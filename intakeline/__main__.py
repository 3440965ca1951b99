import sys

from intakeline.cli import main

sys.exit(main())
