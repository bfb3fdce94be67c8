import sys

from idmend.cli import main

sys.exit(main())
